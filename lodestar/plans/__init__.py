"""Whole jobs. Each public function takes a SparkSession and a table folder
(or already-read DataFrames) and returns the job's result DataFrame; the
``run_*`` functions also write the job's tables."""
