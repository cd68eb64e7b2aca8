"""The unified inventory schema and helpers for parsing stock list fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, substring_index, when

from forecourt.functions.base import recode
from forecourt.functions.numbers import to_number
from forecourt.functions.text import first_non_empty, strip
from forecourt.plans.zones import Zone

# Dealers reuse stock numbers and leave VINs blank, so all four columns are needed to identify a vehicle.
VEHICLE_IDENTITY = ("vin", "model", "stock_no", "odometer")
# Together with the landing time, these columns identify a stock list delivery.
STOCK_LIST_KEY = ("dealer_code", "feed_at")

INVENTORY_ZONE = Zone(
    "unified_inventory",
    {
        "vehicle": """
            vin string, stock_no string, make string, model string, model_year int, mileage int,
            new_or_used string, body_type string""",
        "inventory": """
            row_id bigint, received_at timestamp, on_lot boolean, region string,
            list_price double, special_price double, cost_price double, certified boolean,
            colour string, interior_colour string, interior_material string, body_style string, trim string,
            doors int, fuel_type string, engine string, engine_displacement string, cylinders int,
            transmission string, transmission_speed string, drive_train string, highway_mpg int, city_mpg int,
            build_data string, source_drive_train string, source_interior_material string,
            source_transmission string, source_transmission_speed string,
            photo_url string, page_url string, options array<string>, priority_options array<string>,
            comments string""",
    },
)

# Maps each header of the flat stock layout (sent by providers, read by products) to its unified column name.
FLAT_LAYOUT = {
    "DealerId": "dealer_code",
    "VIN": "vin",
    "BodyType": "body_type",
    "Mileage": "mileage",
    "Make": "make",
    "Model": "model",
    "Year": "model_year",
    "IsNew": "new_or_used",
    "Stock": "stock_no",
    "CostPrice": "cost_price",
    "FuelType": "fuel_type",
    "Exteriorcolor": "colour",
    "Interiorcolor": "interior_colour",
    "DoorCount": "doors",
    "Transmission": "transmission",
    "PhotoUrl": "photo_url",
    "DealerComments": "comments",
    "Drivetrain": "drive_train",
    "Cylinders": "cylinders",
    "BodyStyle": "body_style",
    "Interiormaterial": "interior_material",
    "SourceDataDrivetrain": "source_drive_train",
    "SourceDataInteriorMaterialDescription": "source_interior_material",
    "ListPrice": "list_price",
    "SpecialPrice": "special_price",
    "SourceDataTransmission": "source_transmission",
    "SourceDataTransmissionSpeed": "source_transmission_speed",
    "TransmissionSpeed": "transmission_speed",
    "BuildData": "build_data",
    "HwyMPG": "highway_mpg",
    "CityMPG": "city_mpg",
    "VDP": "page_url",
    "Trim": "trim",
    "Engine": "engine",
    "EngineDisplacement": "engine_displacement",
    "FactoryCertified": "certified",
    "OptionDescription": "options",
    "PriorityOptions": "priority_options",
}
# The value that marks a certified vehicle in the flat layout.
CERTIFIED_FLAG = "C"


def fill_identity_nulls(df: DataFrame) -> DataFrame:
    """Replace nulls in the vehicle identity columns with '' so that missing values compare as equal."""
    return df.fillna("", list(VEHICLE_IDENTITY))


def list_price() -> Column:
    """Parse the advertised price, or the drive-away price if it is empty. Text such as 'POA' does not fall back."""
    return to_number(first_non_empty("advertised_price", "drive_away_price"))


def new_or_used() -> Column:
    """Map the stock condition to 'N' (new) or 'U' (used), treating demo vehicles as used."""
    condition = col("stock_condition")
    return when(condition == "Demo", "U").otherwise(
        recode(lower(strip(condition)), {"new": "N", "used": "U"})
    )


def first_photo() -> Column:
    """Return the first URL in the comma-separated `photo_urls` column."""
    return substring_index("photo_urls", ",", 1)
