"""Jobs over landed tables: each takes ``(spark, root)``, where ``root`` is the folder holding
the landed tables, and returns the job's result as a DataFrame.  Jobs that persist tables
write them under a fresh folder in ``spark.checkpoint.dir`` and return what they wrote."""
