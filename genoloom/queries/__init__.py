"""Predefined queries over a folder of tables (see `genoloom.datasets.SCHEMAS`).

Each query takes a SparkSession and the input folder and returns a DataFrame. Queries that write files also accept an
`output` folder, which defaults to a staging path under `spark.checkpoint.dir`. Each module's `<module>_sql`
counterpart provides equivalent DuckDB SQL where possible, and the tests compare the two implementations.
"""
