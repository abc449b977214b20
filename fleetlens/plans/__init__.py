"""End-to-end jobs. Each takes ``(spark, root)``, ``root`` being the folder of input tables."""
