"""The jobs.  Each public function reads the tables it needs from a data
folder (``<table>.parquet`` per table) and returns the result DataFrame;
``run_*`` functions also deliver the result to its sink."""
