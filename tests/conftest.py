from tests.fixtures import large_table_paths, rough_tables, small_tables, spark, tables

__all__ = ["large_table_paths", "rough_tables", "small_tables", "spark", "tables"]
