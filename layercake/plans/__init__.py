"""Jobs: the layer refresh and the reports users run, as (spark, data_dir) callables."""
