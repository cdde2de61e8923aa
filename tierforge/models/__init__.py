"""Class-balanced random forests and a cascade classifier built from them, as ``pyspark.ml`` estimators."""
