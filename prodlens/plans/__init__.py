"""The analyses, one module per subject.  Each public query takes
``(spark, root)`` where ``root`` is the dataset folder, and returns a DataFrame."""
