"""Ready-made jobs of ``(spark, data_dir)``.

``data_dir`` holds one Parquet file per table (``mortality_rates``, ``air_quality_annual``,
``holdout_predictions``, ``forest_grid``).  Each job returns a DataFrame; jobs that the study
saves write their tables under the session's work folder (see ``trendforest.config``).
"""
