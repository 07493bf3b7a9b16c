"""Spark jobs for word counting, shipment snapshot ingestion and training data preparation."""

import logging

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
