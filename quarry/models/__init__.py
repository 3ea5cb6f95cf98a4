"""Model training: pyspark.ml estimators, the cluster-distance stage and the
plain gradient-descent trainers."""
