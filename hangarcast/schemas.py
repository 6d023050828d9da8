"""Keys, features, labels and input table schemas shared by all jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The target subsystem and the prediction horizon in days, including the current day.
SUBSYSTEM = "3453"
HORIZON_DAYS = 7

# The two classes. A label's index in LABELS is its numeric code.
NON_MAINTENANCE = "NonMaintenance"
MAINTENANCE = "Maintenance"
LABELS = [NON_MAINTENANCE, MAINTENANCE]

# Saved models reference features by index, so their order must not change.
MEASURES = ["flighthours", "flightcycles", "delayedminutes"]
FEATURES = [*MEASURES, "avg_value"]

DAY_KEY = ["aircraftid", "timeid"]
FLIGHT_KEY = ["aircraftid", "file_name"]

# Lineage column identifying the file or database table snapshot that a row came from.
DELIVERY_COLUMN = "delivery"


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The columns that the jobs use from each input table. A source may have additional columns.
TABLE_SCHEMAS = {
    "sensor_files": _build_schema(
        file_name=StringType(),
        landed_at=TimestampNTZType(),
        file_text=StringType(),
    ),
    "sensor_readings": _build_schema(
        aircraftid=StringType(),
        file_name=StringType(),
        read_at=TimestampNTZType(),
        sensor_value=DoubleType(),
        landed_at=TimestampNTZType(),
    ),
    "aircraft_utilization": _build_schema(
        aircraftid=StringType(),
        timeid=DateType(),
        flighthours=DoubleType(),
        flightcycles=IntegerType(),
        delayedminutes=DoubleType(),
        loaded_at=TimestampNTZType(),
    ),
    "operation_interruptions": _build_schema(
        aircraftregistration=StringType(),
        starttime=TimestampNTZType(),
        subsystem=StringType(),
        duration_minutes=IntegerType(),
        recorded_at=TimestampNTZType(),
    ),
    "prediction_requests": _build_schema(
        request_id=LongType(),
        aircraftid=StringType(),
        request_day=StringType(),
        requested_at=TimestampNTZType(),
    ),
    "stored_matrix": _build_schema(
        row_id=LongType(),
        flighthours=StringType(),
        flightcycles=StringType(),
        delayedminutes=StringType(),
        avg_value=StringType(),
        label=StringType(),
    ),
    "stored_tree": _build_schema(
        node_id=LongType(),
        model_name=StringType(),
        node_depth=IntegerType(),
        is_leaf=BooleanType(),
        feature=StringType(),
        threshold=DoubleType(),
        left_id=LongType(),
        right_id=LongType(),
        n_nonmaintenance=LongType(),
        n_maintenance=LongType(),
    ),
}

# Arrival timestamps. Sources that do not track them may omit these columns.
ARRIVAL_COLUMNS = {"landed_at", "loaded_at", "recorded_at", "requested_at"}

# Few jobs use these columns. They default to null if a source omits them.
OPTIONAL_COLUMNS = {"duration_minutes"}

# The event-time column of each table, used to partition database reads.
EVENT_TIME_COLUMNS = {
    "sensor_readings": "read_at",
    "aircraft_utilization": "timeid",
    "operation_interruptions": "starttime",
}
