"""Spark jobs that load, analyse, model and safely release unemployment-benefit claims."""

__version__ = "0.1.0"
