"""Spark ML models that predict long spells. Fits run on executors; only parameters are collected."""
