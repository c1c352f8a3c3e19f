"""The declared schemas of the input tables. The first column of each identifies the source record."""

WINE_MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
FLOWER_MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
PEN_COLUMNS = tuple(f"c{position}" for position in range(17))

WINE_SAMPLES_SCHEMA = f"sample_id BIGINT, {', '.join(f'{name} DOUBLE' for name in WINE_MEASUREMENTS)}, quality DOUBLE"
PEN_STROKES_SCHEMA = (
    f"sample_id BIGINT, {', '.join(f'{name} STRING' for name in PEN_COLUMNS)}"
)
LINES_SCHEMA = "line_id BIGINT, line STRING"
FORUM_POSTS_SCHEMA = "post_id BIGINT, post STRING, tags STRING"

# Fields parsed from each line of `flower_lines` and `life_lines`.
FLOWER_FIELDS_SCHEMA = (
    f"{', '.join(f'{name} DOUBLE' for name in FLOWER_MEASUREMENTS)}, species STRING"
)
LIFE_FIELDS_SCHEMA = (
    "counter DOUBLE, place STRING, life_expectancy DOUBLE, year STRING, region STRING"
)

# The feed writes NA into some numeric columns, so those are read as strings.
FLIGHTS_SCHEMA = """
    record_id BIGINT, flight_year INT, flight_month INT, day_of_month INT, day_of_week INT,
    dep_time STRING, crs_dep_time INT, arr_time STRING, crs_arr_time INT,
    unique_carrier STRING, flight_num INT, tail_num STRING,
    actual_elapsed_time STRING, crs_elapsed_time INT, air_time STRING, arr_delay STRING, dep_delay STRING,
    origin STRING, dest STRING, distance_miles INT, taxi_in STRING, taxi_out STRING,
    cancelled INT, cancellation_code STRING, diverted INT,
    carrier_delay STRING, weather_delay STRING, nas_delay STRING, security_delay STRING, late_aircraft_delay STRING
"""

HOUSE_SALES_SCHEMA = """
    house_id BIGINT, sale_date STRING, price DOUBLE, bedrooms DOUBLE, bathrooms DOUBLE,
    sqft_living DOUBLE, sqft_lot DOUBLE, floors DOUBLE, waterfront DOUBLE, view_score DOUBLE, grade DOUBLE,
    sqft_above DOUBLE, sqft_basement DOUBLE, yr_built DOUBLE, yr_renovated DOUBLE,
    zipcode DOUBLE, latitude DOUBLE, longitude DOUBLE, sqft_living15 DOUBLE, sqft_lot15 DOUBLE
"""

# These two tables use schema inference, but the jobs cannot use the following columns as strings.
OUTLET_NUMERIC_SCHEMA = """
    item_weight DOUBLE, item_visibility DOUBLE, item_mrp DOUBLE, outlet_establishment_year INT, item_outlet_sales DOUBLE
"""
CHURN_NUMERIC_SCHEMA = """
    account_length INT, vmail_messages INT, day_minutes DOUBLE, eve_minutes DOUBLE, night_minutes DOUBLE,
    intl_minutes DOUBLE, day_calls INT, eve_calls INT, night_calls INT, intl_calls INT, monthly_charge DOUBLE,
    service_calls INT, churn BOOLEAN
"""

# Streaming sources need an explicit schema, because there may be no files yet to infer it from.
STREAM_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "forum_posts": FORUM_POSTS_SCHEMA,
    "sms_lines": LINES_SCHEMA,
}
