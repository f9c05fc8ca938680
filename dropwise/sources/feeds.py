"""Schemas for the six feeds: source headings, internal column names and data types."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = IntegerType()
NUMBER = DoubleType()
TIME = TimestampType()


class Field(NamedTuple):
    heading: str
    name: str
    type: DataType


# Delivery metadata: a row's drop number and the arrival time of its file.
DELIVERY_FIELDS = (
    Field("drop_no", "drop_no", INTEGER),
    Field("arrived_at", "arrived_at", TIME),
)


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition. Cells map to `fields` by position, regardless of the header."""

    name: str
    fields: tuple[Field, ...]
    other_headers: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headings(self) -> list[str]:
        return [field.heading for field in self.fields]

    @property
    def headers(self) -> tuple[str, ...]:
        """All valid header lines for this feed."""
        return (",".join(self.headings), *self.other_headers)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def as_headed(self) -> "Feed":
        """Return a copy that uses the source headings as column names, including spaces and percent signs."""
        return replace(
            self,
            fields=tuple(field._replace(name=field.heading) for field in self.fields),
        )

    def with_numbers_as_text(self) -> "Feed":
        """Return a copy with double columns typed as strings to preserve their raw values."""
        fields = (
            field._replace(type=TEXT) if field.type == NUMBER else field
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    def with_delivery(self) -> "Feed":
        """Return a feed with the `drop_no` and `arrived_at` fields appended."""
        return Feed(self.name, self.fields + DELIVERY_FIELDS)


ARTICLE_SALES = Feed(
    "article_sales",
    (
        Field("Date", "sale_date", TEXT),
        Field("Article_ID", "article_id", TEXT),
        Field("Country_Code", "country_code", TEXT),
        Field("Sold_Units", "sold_units", INTEGER),
    ),
)

CAR_ADS = Feed(
    "car_ads",
    (
        Field("car", "car", TEXT),
        Field("price", "price", NUMBER),
        Field("body", "body", TEXT),
        Field("mileage", "mileage", NUMBER),
        Field("engV", "eng_v", TEXT),
        Field("engType", "eng_type", TEXT),
        Field("registration", "registration", TEXT),
        Field("year", "model_year", INTEGER),
        Field("model", "model", TEXT),
        Field("drive", "drive", TEXT),
    ),
)

STOCK_PRICES = Feed(
    "stock_prices",
    (
        Field("Date", "quoted_at", TIME),
        Field("Open", "open_price", NUMBER),
        Field("High", "high_price", NUMBER),
        Field("Low", "low_price", NUMBER),
        Field("Close", "close_price", NUMBER),
        Field("Adjusted Close", "adj_close", NUMBER),
        Field("Volume", "volume", NUMBER),
        Field("Name", "ticker", TEXT),
    ),
    other_headers=("Date,Open,High,Low,Close,Adj Close,Volume,Name",),
)

INVOICES = Feed(
    "supermarket_invoices",
    (
        Field("Invoice ID", "invoice_id", TEXT),
        Field("Branch", "branch", TEXT),
        Field("City", "city", TEXT),
        Field("Customer type", "customer_type", TEXT),
        Field("Gender", "gender", TEXT),
        Field("Product line", "product_line", TEXT),
        Field("Unit price", "unit_price", NUMBER),
        Field("Quantity", "quantity", INTEGER),
        Field("Tax 5%", "tax", NUMBER),
        Field("Total", "total", NUMBER),
        Field("Date", "sale_date", TEXT),
        Field("Time", "sale_time", TEXT),
        Field("Payment", "payment", TEXT),
        Field("cogs", "cogs", NUMBER),
        Field("gross margin percentage", "gross_margin_pct", NUMBER),
        Field("gross income", "gross_income", NUMBER),
        Field("Rating", "rating", NUMBER),
    ),
)

GDP_POPULATION = Feed(
    "gdp_population",
    (
        Field("Country", "country", TEXT),
        Field("Year", "report_year", TEXT),
        Field("GDP", "gdp", NUMBER),
        Field("Population", "population", NUMBER),
    ),
)

LIFE_EXPECTANCY = Feed(
    "life_expectancy",
    (
        Field("Country", "country", TEXT),
        Field("Year", "report_year", TEXT),
        Field("Status", "dev_status", TEXT),
        Field("LifeExpectancy", "life_years", NUMBER),
    ),
)

FEEDS = (
    ARTICLE_SALES,
    CAR_ADS,
    STOCK_PRICES,
    INVOICES,
    GDP_POPULATION,
    LIFE_EXPECTANCY,
)


def resolve_feed(schema: str, name: str = "own") -> Feed:
    """Return the built-in feed named `schema`, or build one from a DDL string such as `id INT, note STRING`."""
    for feed in FEEDS:
        if feed.name == schema:
            return feed
    return Feed(
        name,
        tuple(
            Field(field.name, field.name, field.dataType)
            for field in StructType.fromDDL(schema)
        ),
    )
