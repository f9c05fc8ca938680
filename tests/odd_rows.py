"""Edge-case rows for every recorded table. All data, including the malformed files, is synthetic."""

from datetime import datetime, timedelta
from math import inf, nan

# Strings that are easily mishandled in CSV, JSON, file names or naive comparisons.
TEXTS = [
    None,
    "",
    " ",
    "FR",
    "fr",
    "FR ",
    "\tFR",
    "..",
    "../up",
    "N/A",
    "a, b",
    'say "so"',
    "back\\slash",
    "\\N",
    "null",
    "null-key",
    "#1",
    "007",
    "x=1%2F",
    "_x",
    "\u00d6",
    "O\u0308",
    "\uff5e",
    "\U0001f697",
    "long " * 400,
    '\0"',
    "a,\0",
    "\ufeffFR",
    "\ufdd0",
]
LINE_BREAKS = ["two\nlines", "two\r\nlines", "end\r"]
NUMBERS = [None, nan, inf, -inf, 0.0, -1.0, 1e-7, 0.1 + 0.2, 70_000.0, 70_000.01]

# Deliveries: the sample's first drop, one within the sample's range, and one that leaves a gap in the drop numbers.
FIRST_DELIVERY = (1, datetime(2023, 9, 1, 2))
EARLY_DELIVERY = (2, datetime(2023, 11, 1, 2, 0, 30))
LATE_DELIVERY = (9, datetime(2024, 9, 1, 2, 0, 59, 999_999))

_OLD_TIMES = [
    datetime(1965, 3, 1),
    datetime(1966, 3, 1),
    datetime(1970, 1, 1),
    datetime(1975, 3, 1),
]

_SALE_DATES = [
    "20240229",
    "20230229",
    "2024022",
    "202402290",
    "2024-02-29",
    " 2024022",
    "00000101",
    "19691231",
    "",
]
_SALE_DATES += ["\ufeff20240104"]

_SALES = [
    *(
        ("20240104", text, text, 2, *delivery)
        for text in TEXTS + LINE_BREAKS
        for delivery in (EARLY_DELIVERY, LATE_DELIVERY)
    ),
    *((day, "odd", "AT", 1, *EARLY_DELIVERY) for day in _SALE_DATES),
    *(
        (day, "gap", "SE", 2**31 - 1, *LATE_DELIVERY)
        for day in ("20240301", "20240308", "20240316", "20240316")
    ),
    ("20240301", "none", "XX", None, *LATE_DELIVERY),
    (None, None, None, None, *LATE_DELIVERY),
]


def _make_advert(
    car="Odd",
    price=9_000.0,
    body="van",
    mileage=10.0,
    year=2015,
    model="M",
    drive="full",
    delivery=EARLY_DELIVERY,
):
    return (
        car,
        price,
        body,
        mileage,
        "1,6",
        "petrol",
        "registered",
        year,
        model,
        drive,
        *delivery,
    )


_ADVERTS = [
    *(
        _make_advert(car=text, body=text, model=text, drive=text, year=year)
        for text in TEXTS
        for year in (2010, 2015)
    ),
    *(
        _make_advert(
            car=f"Odd {number}", body=f"{number}", price=number, mileage=number
        )
        for number in NUMBERS
    ),
    *(
        _make_advert(price=number, mileage=number, delivery=LATE_DELIVERY)
        for number in NUMBERS
    ),
    *(
        _make_advert(year=year, delivery=LATE_DELIVERY)
        for year in (None, -(2**31), 2013, 2014, 2**31 - 1)
    ),
    *[_make_advert(car="Same", price=0.1)] * 30,
    *[_make_advert(car="Tail", price=1_000.0)] * 40,
    *(
        _make_advert(car="Tail", price=1_000 * 1.000001 ** (4**power))
        for power in range(13)
    ),
    (*[None] * 10, *LATE_DELIVERY),
]


def _make_bar(
    ticker="ODD",
    at=datetime(2024, 8, 1),
    price=5.0,
    volume=10.0,
    delivery=LATE_DELIVERY,
):
    return at, price, price, price, price, price, volume, ticker, *delivery


_BARS = [
    *(_make_bar(ticker=text) for text in TEXTS),
    *(_make_bar(price=number) for number in NUMBERS),
    *(_make_bar(ticker=f"ODD {number}", price=number) for number in NUMBERS),
    *(
        _make_bar(
            ticker="EDGE", at=datetime(2024, 8, 8) + timedelta(microseconds=offset)
        )
        for offset in (-1, 0, 1)
    ),
    _make_bar(ticker="EDGE", at=datetime(2024, 8, 15, 0, 10)),
    _make_bar(ticker="EDGE", at=datetime(2024, 3, 10, 2, 30, 0, 500), price=7.0),
    _make_bar(
        ticker="EDGE", at=datetime(2023, 9, 1), price=1.0, delivery=EARLY_DELIVERY
    ),
    _make_bar(at=None),
    *(
        _make_bar(ticker="OLD", at=ts, delivery=delivery)
        for ts in _OLD_TIMES
        for delivery in (FIRST_DELIVERY, LATE_DELIVERY)
    ),
]


def _make_invoice(
    id="odd",
    text="A",
    price=10.0,
    quantity=2,
    tax=1.0,
    total=21.0,
    day="3/10/2024",
    time="2:30",
    rating=7.0,
):
    return (
        id,
        text,
        text,
        "Loyalty",
        "F",
        text,
        price,
        quantity,
        tax,
        total,
        day,
        time,
        "Cash",
        1.0,
        2.0,
        3.0,
        rating,
    )


_INVOICE_DAYS = [
    "03/05/2024",
    "2/30/2024",
    "3/5/24",
    "003/5/2024",
    "3/5/+2024",
    "13/1/2024",
    "3/5/0000",
    "",
    None,
]
_INVOICE_TIMES = [
    "0:00",
    "00:00",
    "23:59",
    "24:00",
    "9:5",
    "9:60",
    "9:05:00",
    "009:05",
    "9:05Z",
    None,
]

_INVOICES = [
    (*invoice, *delivery)
    for invoice in (
        *(_make_invoice(id=text, text=text) for text in TEXTS),
        *(
            _make_invoice(**{column: number})
            for column in ("price", "tax", "total", "rating")
            for number in NUMBERS
        ),
        *(
            _make_invoice(rating=rating)
            for rating in (0.9, 1.0, 4.9, 5.0, 7.9, 8.0, 8.9, 9.0, 10.0, 10.1)
        ),
        *(_make_invoice(day=day) for day in _INVOICE_DAYS),
        *(_make_invoice(time=time) for time in _INVOICE_TIMES),
        _make_invoice(quantity=-2, tax=-1.0, total=-21.0),
        _make_invoice(tax=-0.0),
        _make_invoice(quantity=None),
    )
    for delivery in (EARLY_DELIVERY, LATE_DELIVERY)
]

_SEVENTY_DAYS_LATER = EARLY_DELIVERY[1] + timedelta(days=70)

_GDP = [
    *((text, text, 5.0, 1.0, *EARLY_DELIVERY) for text in TEXTS + LINE_BREAKS),
    *(("Oddland", "2015", number, number, *EARLY_DELIVERY) for number in NUMBERS),
    ("Oddland", "2015", 1.0, 1.0, 8, LATE_DELIVERY[1]),
    ("Oldland", "1964", 1.0, 1.0, 9, _OLD_TIMES[0]),
    ("Edgeland", "2015", 1.0, 1.0, 3, _SEVENTY_DAYS_LATER),
    ("Edgeland", "2015", 2.0, 1.0, 3, _SEVENTY_DAYS_LATER + timedelta(microseconds=1)),
    *((f"Flat {n}", "same life", 10.0 * n, 1.0, *EARLY_DELIVERY) for n in (1, 2, 3)),
    *((f"Flat {n}", "same gdp", 10.0, 1.0, *EARLY_DELIVERY) for n in (1, 2, 3)),
]

_LIFE = [
    *((text, text, text, 70.0, *LATE_DELIVERY) for text in TEXTS + LINE_BREAKS),
    *(
        ("Oddland", "2015", "Emerging", number, *delivery)
        for number in NUMBERS
        for delivery in (EARLY_DELIVERY, LATE_DELIVERY)
    ),
    ("Edgeland", "2015", "Emerging", 60.0, *EARLY_DELIVERY),
    *(("Oldland", "1964", None, 60.0, 1, ts) for ts in _OLD_TIMES[::2]),
    *((f"Flat {n}", "same life", None, 70.0, *EARLY_DELIVERY) for n in (1, 2, 3)),
    *((f"Flat {n}", "same gdp", None, 70.0 + n, *EARLY_DELIVERY) for n in (1, 2, 3)),
]

_SALES_FILE = 'Date,Article_ID,Country_Code,Sold_Units\r20240104,1,"A,T",+5\r \t\r20240104,2,,2147483648\r,\r"",3'
_GDP_FILE = "\ufeff\r\n \r\ncountry,YEAR,gdp,Population\nA,2015,1e3,NaN\r\nCountry,Year,GDP,Population\r\nB,2015,x,1,2"
_LIFE_FILE = "Country,Year,Status,LifeExpectancy\nA,2015,Emerging,.5\nCountry,Year,Status,LifeExpectancy\nB,2015\n"
_ADVERT_LINES = [
    "header",
    'A,1.,van,-2E1,,,,+2010,"M, ""x""",',
    ",,,,,,,,,",
    ",,,,,,,,,,",
    " A,x,,y,,,,1.0,,",
    "A,Infinity,,,,,,,,",
]
_BAR_LINES = [
    "header",
    "2024-03-10 02:30:00,1,2,3,4,5,6, T ",
    "2024-02-30,1",
    "202403,1",
    "2024-03-10 25:00:00,1",
]

_HEADERS = {
    "article_sales": "header",
    "car_ads": "header",
    "stock_prices": "header",
    "supermarket_invoices": "header",
    "gdp_population": "Country,Year,GDP,Population",
    "life_expectancy": "Country,Year,Status,LifeExpectancy",
}
_WIDE_LINE = '"Wi,""de",2015,1,2' + "," * 30_000

_FILES = [
    (-index, *file, *LATE_DELIVERY)
    for index, file in enumerate(
        [
            *(
                ("article_sales", name, _SALES_FILE)
                for name in ("../a b:*.csv", "a.gz", "", "_a=b.csv", "_metadata")
            ),
            *(
                ("gdp_population", name, _GDP_FILE)
                for name in ("odd.csv", "odd.CSV", "odd.csv.bak", "_x=1.csv")
            ),
            *(
                ("life_expectancy", "same name", text)
                for text in (_LIFE_FILE, _GDP_FILE, " " + _LIFE_FILE)
            ),
            *(
                ("life_expectancy", "blank.csv", text)
                for text in ("", "", "\ufeff", " \n\t", " \n\t")
            ),
            ("car_ads", "odd.csv", "\n".join(_ADVERT_LINES)),
            ("stock_prices", "odd.csv", "\n".join(_BAR_LINES)),
            *(
                (folder, "wide.csv", f"{header}\n{_WIDE_LINE}")
                for folder, header in _HEADERS.items()
            ),
            ("no such feed", "odd.csv", _LIFE_FILE),
        ],
        start=1,
    )
]

EDGE_CASE_ROWS = {
    "article_sales": _SALES,
    "car_ads": _ADVERTS,
    "stock_prices": _BARS,
    "supermarket_invoices": _INVOICES,
    "gdp_population": _GDP,
    "life_expectancy": _LIFE,
    "csv_files": _FILES,
    "events": [
        (-1, LATE_DELIVERY[1], None, event_type, nan, text)
        for text in TEXTS + LINE_BREAKS
        for event_type in ("purchase", None)
    ],
}
