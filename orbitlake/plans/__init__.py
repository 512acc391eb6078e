"""Jobs and named queries. Each query takes (spark, folder of tables) and
returns a DataFrame; jobs that write take a FeatureStore."""
