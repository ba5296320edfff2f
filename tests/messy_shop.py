"""Generate a small synthetic shop dataset with the dirty data and edge cases that the source allows.

IDs and timestamps are drawn from narrow ranges to produce duplicate keys, tied timestamps and gaps exactly at thresholds.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from tests.helpers import write_shop
from tillhouse.rules import DEFAULT_RULES
from tillhouse.schemas import SOURCE_SCHEMAS

# Covers month ends, a leap day, and the spring-forward DST transition in the test session's time zone.
BASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 4, 30, 23, 30),
    datetime(2023, 12, 31, 23, 0),
    datetime(2024, 2, 29, 23, 59, 30),
    datetime(2024, 3, 3, 12, 0),
    datetime(2024, 3, 10, 2, 0),
    datetime(2024, 8, 31, 23, 30),
    datetime(2024, 9, 27, 8, 0),
    datetime(2024, 11, 3, 1, 0),
]
GAP_SECONDS = [0, 0, 1, 7, 30, 59, 60, 61, 1799, 1800, 1801, 3599, 3600, 3601, 86400]
INVALID_TIMESTAMPS = [
    "",
    "NULL",
    "n/a",
    "0000-00-00 00:00:00",
    "2023-02-30 10:15:00",
    "2024",
]
AMOUNTS = [49.99, 29.99, 0.1, 0.2, -0.3, 0.0, -59.98, 59.98, 5.0, 1.005]
FUNNEL = [
    ("/home", "/home", *DEFAULT_RULES.landers[:3]),
    ("/products",),
    DEFAULT_RULES.product_pages,
    ("/cart",),
    ("/shipping",),
    ("/billing", "/billing-2"),
    ("/thank-you-for-your-order",),
]
NON_FUNNEL_PAGES = [
    "/lander-6",
    "/Billing",
    "/cart/",
    "/help/billing",
    "",
    "/é",
    "/\U0001f9f8",
    "/￮",
    '/q?a="b",c',
]
REFERERS = [
    "https://www.Search.example/a?b",
    "HTTP://WWW.www.blog.example:8080",
    "https://ÉTÉ.example#top",
    " https://padded.example",
    "ftp://files.example",
    "https://www./",
    "NULL",
    "null",
    "",
    None,
]
MALFORMED_FIELDS = [
    "12x",
    "$27.50",
    "44,50",
    "NULL",
    "n/a",
    "",
    "2023-02-30 10:15:00",
    'say "hi"\\',
]


def write_empty_shop(output_dir):
    return write_shop(output_dir)


def write_messy_shop(output_dir, seed):
    return write_shop(output_dir, **generate_messy_tables(seed))


def generate_messy_tables(seed):
    rng = random.Random(seed)
    tables = _generate_source_tables(rng)
    tables["order_snapshots"] = _generate_snapshots(rng, tables["shop_orders"])
    tables["export_lines"] = _generate_export_lines(rng, _generate_source_tables(rng))
    tables["ad_spend"] = _generate_ad_spend(rng)
    return tables


def _generate_source_tables(rng):
    choice = rng.choice

    def random_skewed_id(upper_bound):
        """Return a random ID, skewed so that about a third of the rows share one hot key."""
        return (
            7
            if rng.random() < 1 / 3
            else choice([*range(-2, upper_bound), 2**63 - 1, -(2**63)])
        )

    def random_timestamp():
        return choice(BASE_TIMESTAMPS) + timedelta(
            seconds=choice(GAP_SECONDS) + choice(GAP_SECONDS)
        )

    def random_timestamp_str():
        return (
            choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.05
            else str(random_timestamp())
        )

    def make_session(session_id):
        source = choice(
            [
                "gsearch",
                "gsearch",
                "bsearch",
                "socialbook",
                "direct",
                "NULL",
                "GSearch",
                "",
                None,
            ]
        )
        campaign = choice(["brand", "nonbrand", "brand ", "NULL", None])
        device = choice(
            ["desktop", "desktop", "mobile", "Mobile", "unknown", "wall", ""]
        )
        traffic_fields = (
            source,
            campaign,
            choice(["ad", None]),
            device,
            choice(REFERERS),
        )
        return (
            session_id,
            random_timestamp_str(),
            random_skewed_id(400),
            choice([0, 1, 2]),
            *traffic_fields,
        )

    def make_order(order_id):
        fields = (
            random_skewed_id(330),
            random_skewed_id(400),
            choice(range(1, 9)),
            choice([0, 1, 2]),
            choice(AMOUNTS),
            choice(AMOUNTS),
        )
        return (order_id, random_timestamp_str(), *fields)

    def make_item(item_id):
        fields = (
            random_skewed_id(130),
            choice(range(1, 13)),
            choice([0, 0, 1, 2]),
            choice(AMOUNTS),
            choice(AMOUNTS),
        )
        return (item_id, random_timestamp(), *fields)

    pageviews = []
    for _ in range(420):
        session_id, timestamp, funnel_step = (
            random_skewed_id(330),
            random_timestamp(),
            choice([0, 0, 0, 2, 3]),
        )
        for _ in range(choice([1, 2, 5, 9, 12])):
            page = (
                choice(NON_FUNNEL_PAGES)
                if rng.random() < 0.08
                else choice(FUNNEL[funnel_step % 7])
            )
            pageviews.append(
                (len(pageviews) + choice([0, 0, -3]), timestamp, session_id, page)
            )
            timestamp += timedelta(
                seconds=choice(GAP_SECONDS if rng.random() < 0.3 else GAP_SECONDS[:5])
            )
            funnel_step += choice([1, 1, 1, 1, 1, 1, 0, -1])
    for session_id, interval_seconds in ((900, 3), (901, 3.2), (902, 0.25), (903, 45)):
        scraper_timestamps = [
            BASE_TIMESTAMPS[3] + timedelta(seconds=n * interval_seconds)
            for n in range(40 if interval_seconds == 3 else 130)
        ]
        pageviews += [
            (70_000 * n, timestamp, session_id, "/products")
            for n, timestamp in enumerate(scraper_timestamps)
        ]

    orders = [make_order(n) for n in range(120)] + [
        make_order(random_skewed_id(120)) for _ in range(50)
    ]
    items = [make_item(n) for n in range(260)] + [
        make_item(random_skewed_id(260)) for _ in range(90)
    ]
    for order_id, price, cost in ((500, 5.0, 2.0), (501, 5.01, 2.0), (502, 5.0, 2.01)):
        orders.append((order_id, random_timestamp_str(), 1, 1, 1, 1, 5.0, 2.0))
        items.append((order_id, random_timestamp(), order_id, 1, 1, price, cost))
    tables = {
        "website_sessions": [make_session(n) for n in range(300)]
        + [make_session(random_skewed_id(300)) for _ in range(120)],
        "website_pageviews": pageviews,
        "shop_orders": orders,
        "order_items": items,
        "order_item_refunds": [
            (
                random_skewed_id(150),
                random_timestamp(),
                random_skewed_id(280),
                random_skewed_id(130),
                choice(AMOUNTS),
            )
            for _ in range(160)
        ],
        "products": [
            (n % 7, random_timestamp_str(), choice(["Hare", 'Owl, "small"', None]))
            for n in range(11)
        ],
    }
    return {name: _inject_dirty_rows(rng, rows) for name, rows in tables.items()}


def _inject_dirty_rows(rng, rows):
    rows = [
        tuple(None if rng.random() < 0.03 else value for value in row) for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 6)
    return rng.sample(rows, len(rows))


def _generate_ad_spend(rng):
    choice = rng.choice
    utm_values = (
        ["gsearch", " GSearch", "Été"],
        ["brand", "Brand ", "unused"],
        ["ad", "other ad"],
    )
    rows = [
        (
            choice(range(60)),
            choice(BASE_TIMESTAMPS),
            choice(BASE_TIMESTAMPS),
            *map(choice, utm_values),
            n,
            choice(AMOUNTS),
        )
        for n in range(200)
    ]
    return _inject_dirty_rows(rng, rows)


def _generate_snapshots(rng, orders):
    snapshot_ids = ["20241101_0800", "20250101_0801", "20250115_0000", "20250115_0001"]
    snapshots = {
        snapshot_id: _inject_dirty_rows(rng, rng.sample(orders, len(orders) * 3 // 4))
        for snapshot_id in snapshot_ids
    }
    purged_order = (999, "2022-06-01 10:00:00", 1, 1, 1, 1, 5.0, 2.0)
    snapshots["20250201_0800"] = [*orders[4:], orders[10], purged_order]
    return [
        (snapshot_id, *row) for snapshot_id, rows in snapshots.items() for row in rows
    ]


def _generate_export_lines(rng, tables):
    """Serialize the tables as CSV lines, deliberately corrupting some of them."""
    tables |= {name: tables[name][:12] for name in ("website_sessions", "shop_orders")}
    export_rows = []
    for table_name, rows in tables.items():
        for part in range(2):
            lines = [
                ",".join(SOURCE_SCHEMAS[table_name].names),
                "",
                " ",
                ",".join(SOURCE_SCHEMAS[table_name].names),
            ]
            lines += [_format_csv_line(rng, row) for row in rows[part:300:2]]
            export_rows += [
                (f"{table_name} {part}+é.csv", line_no, table_name, line)
                for line_no, line in enumerate(lines, start=1)
            ]
    export_rows.append(
        ("only_header.csv", 1, "products", "product_id,created_at,product_name")
    )
    return rng.sample(export_rows, len(export_rows))


def _format_csv_line(rng, row):
    fields = ["" if value is None else str(value) for value in row]
    corruption_draw = rng.random()
    if corruption_draw < 0.25:
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
    elif corruption_draw < 0.35:
        fields = rng.choice([fields[:-1], [*fields, ""]])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()
