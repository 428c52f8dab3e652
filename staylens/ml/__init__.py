"""Estimators and models. All are Spark ML stages and can be chained, copied, saved and loaded like MLlib stages."""
