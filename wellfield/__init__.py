"""Migration, validation, reporting and publication of groundwater protection plans on Spark."""

__version__ = "0.1.0"
