"""Explicit schemas for the business exports. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "bookings": _schema(
        accommodation_code=_STRING,
        booking_id=_LONG,
        recorded_at=_TIMESTAMP,
        remarks=_STRING,
        arrival_date=_STRING,
        departure_date=_STRING,
        booking_date=_STRING,
        gbv=_DOUBLE,
        booking_status=_STRING,
    ),
    "weekly_availability": _schema(
        line_id=_LONG,
        accommodation_code=_STRING,
        year=_INT,
        week=_INT,
        availability=_DOUBLE,
    ),
    "week_calendar": _schema(year=_INT, week=_INT, week_start=_DATE),
    "accommodations": _schema(
        accommodation_code=_STRING,
        row_no=_LONG,
        country=_STRING,
        accommodation_type=_INT,
        number_of_persons=_INT,
        bedroom_count=_INT,
        bathroom_count=_INT,
        has_wifi=_INT,
        has_pool=_INT,
        has_private_pool=_INT,
        has_shared_pool=_INT,
        has_indoor_pool=_INT,
        has_outdoor_pool=_INT,
        has_sauna=_INT,
        has_jacuzzi=_INT,
        is_skiing=_INT,
        is_detached=_INT,
        is_on_a_farm=_INT,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        price=_DOUBLE,
        total2017=_DOUBLE,
        total2018=_DOUBLE,
        total2019=_DOUBLE,
        max_total=_DOUBLE,
        weeks_in_2019=_DOUBLE,
        weeks_in_2020=_DOUBLE,
        bookings_count=_DOUBLE,
        total_ho=_DOUBLE,
        total_bv=_DOUBLE,
        acco_description=_STRING,
    ),
    "blockings": _schema(
        accommodation_code=_STRING, origin=_STRING, start_date=_STRING, end_date=_STRING
    ),
    "coastline_shapes": _schema(shape_id=_LONG, wkt=_STRING),
    "elevation_responses": _schema(
        request_id=_LONG,
        accommodation_code=_STRING,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        requested_at=_TIMESTAMP,
        body=_STRING,
    ),
    "elevation_grid": _schema(lat_idx=_INT, lon_idx=_INT, elevation=_DOUBLE),
    "house_months": _schema(
        id=_LONG,
        house_pk=_LONG,
        agency_house_id=_STRING,
        month_start=_DATE,
        max_persons=_INT,
        no_bedrooms=_INT,
        no_bathrooms=_INT,
        pool=_INT,
        indoor_pool=_INT,
        internet=_INT,
        gps_latitude=_DOUBLE,
        gps_longitude=_DOUBLE,
        gbv=_DOUBLE,
    ),
    "listings": _schema(
        listing_id=_LONG,
        accommodates=_DOUBLE,
        beds=_DOUBLE,
        bathrooms=_DOUBLE,
        guests_included=_DOUBLE,
        price=_DOUBLE,
        price_avg=_DOUBLE,
        price_std=_DOUBLE,
        cleaning_fee=_DOUBLE,
        extra_people=_DOUBLE,
    ),
    "training_runs": _schema(
        run_id=_LONG,
        country=_STRING,
        target=_STRING,
        learning_rate=_DOUBLE,
        iterations=_INT,
        l2_lambda=_DOUBLE,
        tree_depth=_INT,
        started_at=_TIMESTAMP,
    ),
    "training_logs": _schema(
        run_id=_LONG, fold=_INT, log_name=_STRING, iter=_INT, rmse=_DOUBLE
    ),
}

# Maps alternative header names in text exports (in lower snake case) to their canonical column names.
HEADER_ALIASES = {
    "arrivaldate": "arrival_date",
    "departuredate": "departure_date",
    "bookingdate": "booking_date",
    "wk_start": "week_start",
    "availablity_fin": "availability",
    "max": "max_total",
    "unnamed_0": "row_no",
}
