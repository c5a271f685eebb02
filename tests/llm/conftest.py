from spark_fixtures import odd, scratch_dir, sf0001, sf001, spark

__all__ = ["odd", "scratch_dir", "sf0001", "sf001", "spark"]
