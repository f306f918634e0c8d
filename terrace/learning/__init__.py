"""Machine learning models on the lake's tables. All are trained in Spark, without sampling."""
