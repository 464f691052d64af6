"""End-to-end jobs.  Each job function takes ``(spark, root, **params)``, reads the
tables it needs from ``root`` and returns a DataFrame; DataFrame-level builders sit
beside them for callers that already hold the inputs."""
