"""Small synthetic test tables with deliberate data quality issues.

Any column except `source_row` and `landed_at` may be null, duplicate keys have conflicting values,
and arrival order is independent of row position in the export.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal

STATES = ["SP"] * 8 + ["RJ", "RJ", "MG", "MG", "BA", "AM", "sp", "SP ", "ZZ"]
CITIES = [
    "vila d'areia-açu",
    "VILA D'AREIA-AÇU",
    "são joão ",
    "rua 7a",
    "",
    "NA",
    "x" * 101,
]
CATEGORIES = [
    "cestos_de_barco",
    "cestos_de_feira",
    "Cestos_de_barco",
    "mantas_de_ateliê",
    "sinos",
]
ZIPS = [1001, 1001, 1001, 1003, 1005, 1050, 1099, 1100, 20000, 0, -3]
UNMATCHED_ZIPS = [1002, 1004, 1075, 1199, -1, -100, 77, 12345678]
INVALID_TIMESTAMPS = [
    "2017-02-30 10:00:00",
    "2017-03-01 24:00:00",
    "2017-03-01 10:00:60",
    "2017-03-01",
    "2017-03-01T10:00:00",
    " 2017-03-01 10:00:00",
    "2017-03-01 10:00:00\n",
    "2017-3-1 10:00:00",
    "0000-01-01 00:00:00",
    "",
]
# This local time does not exist in São Paulo because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2017, 10, 15, 0, 30)
ONE_MICROSECOND = timedelta(microseconds=1)
AMOUNTS = ["10", "10", "32", "1", "19.9", "250.05", "0", "0.01", "-5", "99999999.99"]
MESSAGES = [
    "Ótimo 😊",
    "atrasou",
    'dizia "forte",\r\nmas 30\\40',
    "a\rb\nc",
    " ",
    "",
    "NULL",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate records for every table in a data directory, keyed by file name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return datetime(2016, 11, 1) + timedelta(minutes=rng.randrange(700 * 1440))

    def add_random_offset(
        start: datetime, min_half_hours: int, max_half_hours: int
    ) -> datetime:
        return start + timedelta(
            minutes=30 * rng.randint(min_half_hours, max_half_hours)
        )

    def format_or_corrupt(timestamp: datetime) -> str:
        return choice(INVALID_TIMESTAMPS) if rng.random() < 0.06 else str(timestamp)

    def make_raw_table(
        num_keys: int, make_record: Callable[[int], dict], duplicate_ratio: float = 0.15
    ) -> list[dict]:
        indices = [
            *range(num_keys),
            *rng.choices(range(num_keys), k=int(num_keys * duplicate_ratio)),
        ]
        positions = rng.sample(range(-50, 10**6), len(indices))
        return [
            {
                "source_row": position,
                "landed_at": datetime(2017, 10, 1)
                + timedelta(hours=12 * rng.randrange(240)),
                **inject_nulls(make_record(idx)),
            }
            for idx, position in zip(indices, positions)
        ]

    def inject_nulls(record: dict) -> dict:
        return {
            name: None if rng.random() < 0.04 else value
            for name, value in record.items()
        }

    def make_party(role: str, idx: int) -> dict:
        return {
            f"{role}_id": f"{role[0]}{idx}",
            f"{role}_zip_code_prefix": choice(ZIPS * 3 + UNMATCHED_ZIPS),
            f"{role}_city": choice(CITIES),
            f"{role}_state": choice(STATES),
        }

    def make_order(idx: int) -> dict:
        purchased_at = DST_GAP_TIMESTAMP if idx % 40 == 0 else random_timestamp()
        return {
            "order_id": f"o{idx}",
            "customer_id": choice(
                ["c1", f"c{rng.randrange(84)}", f"c{rng.randrange(84)}"]
            ),
            "order_status": choice(
                ["delivered"] * 12 + ["Delivered", "shipped", "y" * 51]
            ),
            "order_purchase_timestamp": format_or_corrupt(purchased_at),
            "order_approved_at": format_or_corrupt(
                add_random_offset(purchased_at, -1, 20)
            ),
            "order_delivered_carrier_date": format_or_corrupt(
                add_random_offset(purchased_at, 0, 99)
            ),
            "order_delivered_customer_date": format_or_corrupt(
                add_random_offset(purchased_at, -20, 500)
            ),
            "order_estimated_delivery_date": format_or_corrupt(
                add_random_offset(purchased_at, 200, 400)
            ),
        }

    def make_order_item(idx: int) -> dict:
        is_bulk_order = idx < 60
        return {
            "order_id": f"o{idx // 30}" if is_bulk_order else f"o{idx // 3}",
            "order_item_id": idx % 30 + 1 if is_bulk_order else idx % 3 + 1,
            "product_id": f"p{int(32 * rng.random() ** 2)}",
            "seller_id": choice(
                ["s0", f"s{rng.randrange(26)}", f"s{rng.randrange(26)}"]
            ),
            "shipping_limit_date": random_timestamp(),
            "price": Decimal(choice(AMOUNTS)),
            "freight_value": Decimal(choice(AMOUNTS)),
        }

    def make_payment(idx: int) -> dict:
        return {
            "order_id": f"o{idx % 310}",
            "payment_sequential": idx // 310 + 1,
            "payment_type": choice(
                ["credit_card", "credit_card", "boleto", "voucher", "Boleto"]
            ),
            "payment_installments": choice([-1, 0, 1, 1, 6, 7, 12, 13, None]),
            "payment_value": Decimal(choice(AMOUNTS)),
        }

    def make_review(idx: int) -> dict:
        created_at = choice(
            [DST_GAP_TIMESTAMP, datetime(2018, 7, 1), random_timestamp()]
        )
        return {
            "review_id": f"r{idx}",
            "order_id": f"o{rng.randrange(310)}",
            "review_score": choice([0, 1, 2, 3, 4, 5, 5, 10]),
            "review_comment_title": choice([None, "bom", "😊" * 100, "t" * 101]),
            "review_comment_message": choice(MESSAGES),
            "review_creation_date": created_at,
            "review_answer_timestamp": add_random_offset(created_at, -5, 9)
            - ONE_MICROSECOND * choice([0, 0, 1]),
        }

    def make_product(idx: int) -> dict:
        sizes = [10, 10, 20] * 12 + [0, -1, 10000, 2**31 - 1]
        return {
            "product_id": f"p{idx}",
            "product_category_name": choice(CATEGORIES),
            "product_name_lenght": 40,
            "product_description_lenght": choice([0, 100, 101, 500, 501]),
            "product_photos_qty": choice([0, 1, 3]),
            "product_weight_g": choice(
                [0, 500, 501, 2000, 5000, 5001, 10000] * 3 + [10001]
            ),
            **{
                f"product_{dimension}_cm": 2**31 - 1 if idx == 29 else choice(sizes)
                for dimension in ("length", "height", "width")
            },
        }

    def make_geolocation(_idx: int) -> dict:
        latitudes = [-23.5, -23.500000001, -23.001953125, rng.uniform(-30, 0)] * 5
        return {
            "geolocation_zip_code_prefix": choice(ZIPS),
            "geolocation_lat": choice(
                [*latitudes, 90.0, 90.000000001, -0.0, 1e300, float("nan")]
            ),
            "geolocation_lng": choice(
                [-46.6, -46.6, rng.uniform(-60, -35), -180.0, 181.0]
            ),
            "geolocation_city": choice(CITIES),
            "geolocation_state": choice(STATES),
        }

    def make_translation(idx: int) -> dict:
        return {
            "product_category_name": CATEGORIES[idx],
            "product_category_name_english": choice(
                ["boat_baskets", "studio_blankets", "Ézé", None]
            ),
        }

    def make_quality_log_entry() -> dict:
        return {
            "check_timestamp": datetime(2018, 11, 29)
            + ONE_MICROSECOND * choice([-1, 0, 10**12]),
            "table_name": choice(["orders", "Orders", "customers", "products", None]),
            "check_type": choice(["validation", "accuracy", None]),
            "quality_score": Decimal(choice(["0", "99.99", "100", "33.33"])),
        }

    def make_process_log_entry() -> dict:
        started_at = choice([DST_GAP_TIMESTAMP, random_timestamp()])
        return {
            "process_name": "Store orders",
            "process_type": "load",
            "start_timestamp": started_at,
            "end_timestamp": started_at
            + timedelta(microseconds=rng.randint(-(10**10), 10**10)),
            "status": choice(["completed", "failed", "running"]),
            "records_processed": 5,
            "records_rejected": 0,
        }

    return {
        "raw_orders": make_raw_table(300, make_order),
        "raw_order_items": make_raw_table(930, make_order_item),
        "raw_payments": make_raw_table(400, make_payment),
        "raw_reviews": make_raw_table(280, make_review),
        "raw_customers": make_raw_table(
            80,
            lambda n: {**make_party("customer", n), "customer_unique_id": f"u{n // 2}"},
        ),
        "raw_sellers": make_raw_table(24, lambda n: make_party("seller", n)),
        "raw_products": make_raw_table(30, make_product),
        "raw_geolocation": make_raw_table(250, make_geolocation),
        "raw_category_translation": make_raw_table(
            4, make_translation, duplicate_ratio=1
        ),
        "past_quality_log": [
            {"log_id": n, **inject_nulls(make_quality_log_entry())} for n in range(60)
        ],
        "past_process_log": [
            {"process_id": n, **inject_nulls(make_process_log_entry())}
            for n in range(40)
        ],
        "csv_drops": [{"file_id": 1, "source_name": "reviews", "content": None}],
    }
