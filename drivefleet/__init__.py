"""drivefleet: Spark jobs for storage-fleet drive telemetry.

Raw daily drive reports are cleaned into a typed store, profiled for data
quality, and queried for reliability: vault-days with several failures,
failing models and vaults, and power-on hours of failed and healthy drives.
Every job is a DataFrame plan; see README.md for the catalogue.
"""

__version__ = "0.1.0"
