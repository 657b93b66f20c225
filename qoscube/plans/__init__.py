"""The jobs: each public ``*_kpi``/report/query function takes ``(spark, base_dir)``."""
