"""Small input tables covering data quality edge cases. All data, including the corrupted files, is synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta

from basketline.functions.dates import date_range

NAN, INF = math.nan, math.inf
LONG_ID = 2**53 + 1
SKEWED_PRODUCT_ID = 1

# Two root categories share a name, one branch has no root, one parent is unknown, and two categories form a cycle.
CATEGORIES = [
    (1000000, "食品", 1, 0.5, None, None),
    (1010000, "粮油", 2, 0.5, None, 1000000),
    (1010001, "大米", 3, 0.3, 12.5, 1010000),
    (1010002, "食用油", 3, 0.2, NAN, 1010000),
    (1010003, "杂粮", 3, None, 3.0, 1010000),
    (1010101, "糙米", 4, 0.1, 9.0, 1010002),
    (1010102, "红米", 5, 0.1, 9.0, 1010101),
    (1010103, "黑米", 6, 0.1, 9.0, 1010102),
    (2000000, ' 其他, "杂项" ', 1, 0.2, None, None),
    (2010001, "文具", 2, 0.2, 5.0, 2000000),
    (2010002, "错挂", 3, 0.05, 5.0, 1010000),
    (3000000, ' 其他, "杂项" ', 1, 0.1, None, None),
    (3010001, "玩具", 3, 0.1, 40.0, 3000000),
    (4010001, "无根", 3, 0.1, 7.0, 4010000),
    (5000000, "零权重", 1, 0.0, None, None),
    (5010001, "赠品", 2, 0.0, 1.0, 5000000),
    (6010001, "环甲", 2, 0.05, 2.0, 6010002),
    (6010002, "环乙", 3, NAN, 2.0, 6010001),
    (6010003, "自环", 2, 0.05, 2.0, 6010003),
]

PRODUCTS = [
    (1, 1010001, "大米甲", 0.5, 9.0, 2),
    (1, 1010001, "大米甲", 0.5, 9.0, 2),
    (2, 1010001, "大米乙", 0.25, 20.0, None),
    (2, 2010001, "NULL", 0.1, -1.0, 7),
    (3, 1010002, '花生油 "5L", 特价\\', 1.0, 0.0, 1),
    (4, 1010103, " 黑米 ", 0.7, 11.0, 0),
    (5, 2010001, "铅笔", 0.9, 2.0, 0),
    (6, 2010002, "橡皮", 1.0, 1.0, 3),
    (7, 3010001, "积木", 1.0, 50.0, 0),
    (7, 3010001, "积木", -0.25, 50.0, 0),
    (8, 4010001, "杂货", 1.0, 7.0, 0),
    (9, 5010001, "贴纸", 1.0, 1.0, 0),
    (10, 6010001, "环", 1.0, 2.0, 0),
    (11, 1010001, "无价", 0.2, None, 0),
    (12, 1010001, "无权重", NAN, 4.0, 0),
    (13, 9010001, "无类目", 1.0, 4.0, 0),
    (14, 1010003, "小米", 1.0, 4.0, 0),
    (15, 1010001, "新品", 0.3, 8.0, 0),
    (16, 1010001, "微价", 0.3, 8.0, 0),
    (17, None, None, 0.3, NAN, None),
    (None, 1010001, "无编号", 0.3, 8.0, 0),
    (LONG_ID, 1010001, "长编号", 0.2, 8.0, 0),
    (LONG_ID - 1, 1010001, "长编号的邻居", 0.1, 8.0, 0),
]

DAYS = [
    *date_range(date(2025, 5, 10), date(2025, 6, 22)),
    *date_range(date(2025, 7, 19), date(2025, 7, 21)),
    date(2025, 8, 3),
    date(2025, 9, 9),
    date(2025, 11, 1),
    *date_range(date(2025, 12, 29), date(2025, 12, 31)),
    *date_range(date(2026, 1, 2), date(2026, 1, 4)),
    date(2026, 3, 7),
    date(2026, 5, 16),
    *date_range(date(2027, 1, 5), date(2027, 1, 6)),
]
DAYS.remove(date(2025, 5, 25))


def _generate_quotes(rng: random.Random) -> list[dict]:
    category_by_product = {
        product: category for product, category, *_ in reversed(PRODUCTS)
    }
    price_by_product = {
        product: rng.randrange(800, 1400) / 100
        for product in [*range(1, 19), LONG_ID, LONG_ID - 1, None]
    }
    rows = []

    def maybe_inject_anomaly(default: object, *anomalies: object) -> object:
        return rng.choice(anomalies) if rng.random() < 0.06 else default

    for dt in DAYS:
        for product in price_by_product:
            if rng.random() < 0.15:
                price_by_product[product] = round(
                    price_by_product[product] * rng.uniform(0.85, 1.15), 2
                )
            is_absent = (product == 15 and dt < DAYS[9]) or (
                product == 5 and dt > DAYS[30]
            )
            if is_absent or (
                dt != DAYS[0] and rng.random() < (0.6 if product == 6 else 0.15)
            ):
                continue
            for _ in range(12 if product == SKEWED_PRODUCT_ID else rng.randint(1, 2)):
                shop = rng.choice(["a", "A", "a ", "店", "b"])
                price = round(
                    price_by_product[product] + len(shop.encode()) / 10, 2
                ) * (8 if dt == date(2025, 6, 2) else 1)
                deadline = datetime.combine(dt + timedelta(days=1), time(1))
                rows.append(
                    {
                        "dt": dt,
                        "product_id": product,
                        "category_id": maybe_inject_anomaly(
                            category_by_product.get(product, 1010001),
                            None,
                            2010001,
                            -1010001,
                        ),
                        "name": maybe_inject_anomaly(
                            f"商品{product}",
                            None,
                            "",
                            "N/A",
                            ' 逗号, "引号" \\',
                            "\N{IDEOGRAPHIC SPACE}x",
                        ),
                        "price": maybe_inject_anomaly(
                            price,
                            None,
                            NAN,
                            INF,
                            -INF,
                            0.0,
                            -3.0,
                            0.00001,
                            price * 4,
                            price * 100,
                        ),
                        "change_date": maybe_inject_anomaly(
                            dt.isoformat(),
                            None,
                            "2025-02-30",
                            "2025-5-1",
                            f"{dt} ",
                            "0000-01-01",
                        ),
                        "platform": maybe_inject_anomaly(
                            "店铺" if shop == "店" and dt > DAYS[3] else "web",
                            None,
                            "Web",
                            "unknown",
                        ),
                        "shop_id": maybe_inject_anomaly(shop, None, ""),
                        "sales_volume": maybe_inject_anomaly(
                            rng.randint(1, 30), None, 0, -2
                        ),
                        "received_at": deadline
                        + maybe_inject_anomaly(
                            timedelta(hours=-rng.randint(1, 3)),
                            timedelta(0),
                            timedelta(days=12),
                        ),
                    }
                )
    for row in rows:
        if (row["product_id"], row["dt"]) == (16, DAYS[0]):
            row["price"] = 0.00001
    # The first and last days have no valid price, and one timestamp falls in a daylight saving time gap.
    rows += [
        {**rows[0], "dt": dt, "price": None}
        for dt in (DAYS[0] - timedelta(days=2), DAYS[-1] + timedelta(days=2))
    ]
    rows.append(
        {**rows[0], "dt": date(2026, 3, 7), "received_at": datetime(2026, 3, 8, 2, 30)}
    )
    rows += [
        {
            **row,
            "received_at": row["received_at"] + timedelta(days=rng.choice([0, 3, 400])),
        }
        for row in rows[::40]
    ]
    rng.shuffle(rows)
    return [{"quote_id": quote_id, **row} for quote_id, row in enumerate(rows, 1)]


def _generate_corrections(rng: random.Random, quotes: list[dict]) -> list[dict]:
    rows = []
    for correction_id in range(1, 151):
        quote = rng.choice(quotes[:110])
        delay_hours = rng.choice([-1, 0, 5, 5, 168, 168.01, 900])
        rows.append(
            {
                "correction_id": correction_id,
                "quote_id": quote["quote_id"] if correction_id % 10 else -correction_id,
                "withdrawn": rng.random() < 0.25,
                "dt": rng.choice([quote["dt"], quote["dt"], DAYS[0], rng.choice(DAYS)]),
                "product_id": rng.choice(
                    [quote["product_id"], quote["product_id"], None, 99]
                ),
                "price": rng.choice([9.5, 12.25, 10.0, None, 0.0, NAN]),
                "issued_at": quote["received_at"] + timedelta(hours=delay_hours),
            }
        )
    return rows + rows[::7]


def _generate_reviews(rng: random.Random, quotes: list[dict]) -> list[tuple]:
    outlier_ids = [row["quote_id"] for row in quotes if (row["price"] or 0) > 60]
    reviewed_ids = [*outlier_ids, *outlier_ids[::2], *range(1, 60), -5, -5]
    review_timestamps = [datetime(2025, 6, 1), datetime(2028, 1, 1)]
    return [
        (
            review_id,
            quote_id,
            rng.choice([True, False, None]),
            rng.choice(review_timestamps),
        )
        for review_id, quote_id in enumerate(reviewed_ids)
    ]


def _files() -> dict[str, bytes]:
    header = "product_id,category_id,name,price,change_date"
    first_day_lines = [
        header,
        "1,1010001,,5,2025-05-17",
        '1,1010001.0,"甲, ""特价"" \\",2e1,2025-05-17',
        "",
        f'{LONG_ID}.0,"NULL",12" 披萨,+.5,昨天',
        '"2",1010001, 乙 ,"20.",',
        "2,1010001,乙,20,2025-02-30",
        '3,1010002,"未闭合,50,2025-05-17',
        "3,1010002,多,一列,50,2025-05-17",
        "3,1010002",
        " ",
        header,
        "SKU3,1010002,丙,50,2025-05-17",
        "3,9223372036854775808,丙,50,2025-05-17",
        "３,1010002,丙,50,2025-05-17",
        "3.00,1010002,丙,50,2025-05-17",
        "3,1010002,丙, 50,2025-05-17",
        "3,1010002,丙,1e999,2025-05-17",
        "3,1010002,丙,50d,2025-05-17",
        "3,1010002,丙,inf,2025-05-17",
        "#N/A,1010002,丙,50,2025-05-17",
        "3,1010002,丙,nan,2025-05-17",
        "3,1010002,丙,-0.0,2025-05-17",
        f'-4,1010002,"{"长" * 3000}{chr(34) * 2000}",0.00001,2025-05-17',
    ]
    text_by_path = {
        "a/categories.csv": "parent,category,category_id,hierarchy,weight,price\n"
        "null,食品,1000000,1,1,\n1000000,米,1010001,3,0.4,1\n1000000,米,1010001,3,0.1,1\n1000000,油,1010002,x,0.2,1\n",
        "a/products.csv": "product_id,category_id,name,weight,price,change_count\r\n"
        f"1,1010001,甲,0.75,9,\r\n2,1010001,乙,0.25,20,1.0\r\n{LONG_ID},1010001,长,0.5,1,0\r\n3,1010002,丙,1,,0\r\n",
        "b/products.csv": "product_id,category_id,name,weight,price,change_count\n"
        "1,1010001,甲,0.5,9,0\n2,1010001,乙,重,1,0\n",
        "c/products.csv": "product_id,category_id,name\n1,1010001,甲\n",
        "a/daily_price/daily_prices_20250517.csv": "\n".join(first_day_lines) + "\n",
        "b/daily_price/daily_prices_20250517.csv": f"{header}\n1,2010001,另一家,10,2025-05-17\n",
        "a/daily_price/daily_prices_20250518.csv": 'extra,"name",price,change_date,category_id,product_id\r\n'
        "x,甲,11,2025-05-18,1010001,1\r\n\r\nx,乙,30,2025-05-18,1010001,2\r\nx,乙,3",
        "a/daily_price/daily_prices_20250519.csv": "",
        "a/daily_price/daily_prices_20250520.csv": f"{header}\n\n\r\n",
        "a/daily_price/daily_prices_20250521.csv": header.replace("price", "价格")
        + "\n1,1010001,甲,5,\n",
        "a/daily_price/daily_prices_20250522.csv": f"\n{header}\n1,1010001,甲,5,\n",
        "a/daily_price/daily_prices_20250523.csv": header,
        "a/deep/daily_price/daily_prices_20250601.csv": f"{header}\n1,1010001,甲,15,\n",
        "a/daily_price/daily_prices_20251340.csv": f"{header}\n1,1010001,甲,5,\n",
        "a/daily_price/daily_prices_20250517.csv.bak": f"{header}\n1,1010001,甲,5,\n",
        "a/daily_price/Daily_Prices_20250524.CSV": f"{header}\n1,1010001,甲,5,\n",
        "a/notes.txt": "备注",
    }
    files = {path: text.encode("gbk") for path, text in text_by_path.items()}
    files["b/daily_price/daily_prices_20250518.csv"] = (
        f"{header}\n".encode()
        + b"1,1010001,\xff,5,\n1,1010001,x,5,\xc2\n1,1010001,\xaa\xa1,5,\n2,1010001,y,30,\n"
    )
    return files


FILES = _files()


def generate_messy_tables() -> dict[str, list]:
    """Generate deterministic rows for all input tables."""
    rng = random.Random(7)
    quotes = _generate_quotes(rng)
    landed_at = datetime(2025, 6, 1)
    official_cpi = [
        (
            root_id,
            date(2025, month, 1),
            rng.choice([None, *(rng.uniform(98, 103) for _ in range(9))]),
            release_date,
        )
        for root_id in range(1000000, 7000000, 1000000)
        for month in (5, 6, 7, 8)
        for release_date in (
            date(2025, month + 1, 9),
            date(2025, month + 1, 30),
            date(2025, month + 2, 1),
        )
    ]
    return {
        "price_quotes": quotes,
        "products": PRODUCTS,
        "categories": CATEGORIES,
        "quote_corrections": _generate_corrections(rng, quotes),
        "quote_reviews": _generate_reviews(rng, quotes),
        "official_cpi": official_cpi,
        "source_files": [
            (path, landed_at + timedelta(days=rng.randint(0, 9)), data)
            for path, data in FILES.items()
        ],
        "archive_objects": [
            ("a/raw/products.csv", len(FILES["a/products.csv"]), landed_at),
            ("a/raw/categories.csv", 1, landed_at),
            ("a/raw/leftover.partial", 3, landed_at),
        ],
    }
