"""Schemas of the drive telemetry tables and of the results built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# The five identity/status fields that open every raw daily drive report, in file order.
IDENTITY_FIELDS = ["date", "serial_number", "model", "failure", "vault_id"]

# The 34 S.M.A.R.T. attribute fields of a raw report, in file order.
ATTRIBUTE_FIELDS = [
    "s1_read_error_rate",
    "s2_throughput_performance",
    "s3_spin_up_time",
    "s4_start_stop_count",
    "s5_reallocated_sector_count",
    "s7_seek_error_rate",
    "s8_seek_time_performance",
    "s9_power_on_hours",
    "s10_spin_retry_count",
    "s12_power_cycle_count",
    "s173_wear_leveling_count",
    "s174_unexpected_power_loss_count",
    "s183_sata_downshift_count",
    "s187_reported_uncorrectable_errors",
    "s188_command_timeout",
    "s189_high_fly_write_",
    "s190_airflow_temperature_cel",
    "s191_g_sense_error_rate",
    "s192_power_off_retract_count",
    "s193_load_unload_cycle_count",
    "s194_temperature_celsius",
    "s195_hardware_ecc_recovered",
    "s196_reallocated_event_count",
    "s197_current_pending_sector",
    "s198_offline_uncorrectable",
    "s199_udma_crc_error_count",
    "s200_multi_zone_error_rate",
    "s220_disk_shift",
    "s222_loaded_hours",
    "s223_load_retry_count",
    "s226_load_in_time",
    "s240_head_flying_hours",
    "s241_total_lbas_written",
    "s242_total_lbas_read",
]

# All 39 delivered CSV fields, in the order a raw file binds them.
RAW_FIELDS = IDENTITY_FIELDS + ATTRIBUTE_FIELDS

# Delivery columns that travel with raw rows once they are landed.
DELIVERY_FIELDS = ["src_file", "received_at"]

# The six columns cleaning keeps.
KEPT_FIELDS = ["date", "serial_number", "model", "failure", "vault_id", "s9_power_on_hours"]

RAW_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("serial_number", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("failure", T.IntegerType(), True),
        T.StructField("vault_id", T.IntegerType(), True),
        T.StructField("s9_power_on_hours", T.DoubleType(), True),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType(), False),
        T.StructField("run_ts", T.StringType(), False),
        T.StructField("query_name", T.StringType(), False),
        T.StructField("file_format", T.StringType(), False),
        T.StructField("elapsed_s", T.DoubleType(), False),
    ]
)

SUMMARY_COLUMNS = ["min", "25th_percentile", "50th_percentile", "75th_percentile", "max"]
