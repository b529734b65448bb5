"""Model fitting on Spark: MLlib forests and boosted trees, and a
data-parallel recurrent sequence model."""
