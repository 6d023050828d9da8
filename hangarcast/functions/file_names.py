"""Parse flight file names of the form ``DDMMYY-<route and serial>-<registration>.csv``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarcast.functions.parsing import parse_date

# File naming convention used by the flight recorders.
EXTENSION = ".csv"
REGISTRATION_LENGTH = 6
DATE_STAMP_FORMAT = "ddMMyy"
DATE_STAMP_CENTURY = "20"


def extract_aircraft_id(file_name: Column) -> Column:
    """Extract the registration before the extension, or null if this is not a flight file."""
    suffix_length = REGISTRATION_LENGTH + len(EXTENSION)
    is_flight_file = file_name.endswith(EXTENSION) & (
        F.length(file_name) >= suffix_length
    )
    return F.when(
        is_flight_file, F.substring(file_name, -suffix_length, REGISTRATION_LENGTH)
    )


def extract_date_stamp(file_name: Column) -> Column:
    """Extract the file name prefix expected to contain the departure date."""
    return F.substring(file_name, 1, len(DATE_STAMP_FORMAT))


def extract_file_date(file_name: Column) -> Column:
    """Extract the departure date, or null if the date stamp is invalid."""
    day, month, year = (F.substring(file_name, start, 2) for start in (1, 3, 5))
    return parse_date(
        F.concat_ws("-", F.concat(F.lit(DATE_STAMP_CENTURY), year), month, day)
    )


def extract_date_stamp_number(file_name: Column) -> Column:
    """Extract the date stamp as a DDMMYY integer, or 0 if malformed. Cheaper than date parsing."""
    date_stamp = extract_date_stamp(file_name)
    is_plausible = date_stamp.between("01", "32") & F.substring(
        file_name, 3, 2
    ).between("01", "12")
    return F.coalesce(F.when(is_plausible, date_stamp.try_cast("int")), F.lit(0))


def format_date_stamp(day: Column) -> Column:
    """Format a date as the date stamp used in file names."""
    return F.date_format(day, DATE_STAMP_FORMAT)
