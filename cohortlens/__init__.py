"""Customer lifecycle and cohort analytics on Spark DataFrames.

Profiling, cleaning, monthly cohorts, retention, ARPU, churn and net revenue retention over retail invoice lines,
plus ingestion of raw export files, stored report jobs and streaming updates.
"""
