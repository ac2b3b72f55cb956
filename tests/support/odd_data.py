"""A small test dataset consisting mostly of edge cases. All data, including the corrupt data, is synthetic."""

from datetime import date, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from tests.support.builders import (
    HEADER,
    at,
    make_csv,
    make_sheet_xml,
    make_workbook,
    write_dataset,
)

START = at("2025-03-22")
METRICS = [
    "SUPPLY",
    "RETURN",
    "CONSUMPTION",
    "T1",
    "T2",
    "ПОКАЗАНИЯ",
    "consumption",
    "flow_supply",
]

TIMESTAMP_TEXTS = [
    *(
        "2025-04-01",
        "2025-04-01 10:30",
        "2025-04-01T10:30:15.25",
        "2025-04-01T10:30Z",
        "2025-04-01 23:30:00-02:00",
    ),
    *(
        "20250401",
        "01.04.2025",
        "13.04.2025 7:05",
        "4/9/2025 07:05:09",
        "\xa02025-04-02 08:00\t",
        "1969-12-31 23:59",
    ),
    *(
        "31.02.2025",
        "2025-04-01 24:00",
        "2025-04-01 10:00+18:01",
        "1.4/2025",
        "10:30",
        "45760",
        "N/A",
        " ",
        "",
        None,
    ),
]
NUMBER_TEXTS = [
    "12,5",
    " 7. ",
    ".5",
    "1_000",
    "1e3",
    "-3",
    "250",
    "-inf",
    "+NaN",
    "1__0",
    "1d",
    "1,234.5",
    "",
    None,
]
NAME_TEXTS = [
    " Дом №5 ",
    "дом №5",
    "ＡＢ１",
    "a _b",
    "---",
    "Straße 1",
    "ИТП-1/а.",
    "N/A",
    "\u3000",
    "",
    None,
]
METRIC_TEXTS = [
    *(
        "Подача",
        "Температура подачи",
        "Т2",
        "t1",
        "G1",
        "flow-return",
        "Объём за период",
        "Показания",
    ),
    *("Наработка насоса", " water\xa0 level ", "\t", None),
]
UNIT_TEXTS = ["куб. м", "M3/H", "°С", "л/c", "kWh", " Bar ", " ", None]
HEADERS = [
    HEADER,
    ["Дата", "Дом", "ИТП", "Счетчик", "Параметр", "Значение", "Ед. изм."],
    ["date", "building", None, "Счётчик", "parameter", "VALUE", "units"],
    ["Дата поверки", "Здание", "two\nlines", "Время"],
    [],
]


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> str:
    """Write the edge-case dataset and return its path."""
    rng = Random(seed)
    raw_readings = [
        (f"raw/2025-04-08/{name}", name, row_num, *_generate_typed_cells(rng))
        for name in ("Ведомость ХВС.xlsx", "гвс.xls.xlsx", "B.XLSX", "c.csv", "d.csv")
        for row_num in range(1, 121)
    ]
    headers = dict(zip(sorted({row[0] for row in raw_readings}), HEADERS))
    meters = [
        (f"m{index}", f"i{index // 8}", f"code_{index}", METRICS[index % 8], "m3")
        for index in range(8 * 6)
    ]
    return write_dataset(
        data_dir,
        raw_files=_generate_files(rng),
        raw_readings=raw_readings,
        raw_rows=[
            (*row[:3], headers[row[0]], [*row[3:], "extra"][: rng.randint(3, 12)])
            for row in raw_readings
        ],
        load_registry=[
            (
                f"load{index}",
                f"raw/2025-04-01/{name}",
                name,
                rng.choice([None, START]),
                _random_timestamp(rng),
                count,
                None,
            )
            for index, (name, count) in enumerate(
                zip("яzzBa😀ｚxy", [60, 60, None, 59, 60, 60, 0, 60, 1]), 2
            )
        ],
        parsed_readings=[
            row
            for index in range(10)
            for row in _generate_load_readings(rng, index, 60)
        ],
        reparsed_readings=[
            row
            for index in (1, 3, 4, 7, 12)
            for row in _generate_load_readings(rng, index, 5 * index, 7)
        ],
        buildings=[
            *(
                ("b0", "ДОМ_NO5", "D1"),
                ("b1", "AB1", None),
                ("b2", "BUILDING_XVS", "D1"),
                ("b3", "ДОН_NO5", ""),
            ),
            *(("b8", "LONELY", None), ("b9", "ДЛИННЫЙ_" * 40, "D2")),
        ],
        itps=[(f"i{index}", f"b{index}", f"ITP_{index}") for index in range(5)],
        meters=meters,
        measurements=_generate_measurements(
            rng, [meter[0] for meter in meters[:-2]] + ["lost"]
        ),
        district_register=[
            (
                name,
                rng.choice(["D1", " D2\xa0", "D10", " ", None]),
                rng.choice([None, START, at("1960-01-01")]),
            )
            for name in (
                NAME_TEXTS
                + [
                    "Дор №5",
                    "Дом №6",
                    "lonly",
                    "LONELY!!!x",
                    "длинный " * 39 + "длиный ",
                ]
            )
            * 3
        ],
        incident_marks=2
        * [
            (
                mark_id,
                code,
                day,
                rng.choice(["leak", "meter_fault", None]),
                rng.choice([None, _random_timestamp(rng)]),
            )
            for mark_id, (code, day) in enumerate(
                (code, day)
                for code in ("ДОМ_NO5", "AB1", "NOWHERE", None)
                for day in (
                    date(2025, 3, 22),
                    date(2025, 3, 22),
                    date(2025, 3, 25),
                    None,
                )
            )
        ],
    )


def _random_timestamp(rng: Random):
    return START + timedelta(hours=rng.randrange(0, 96, 8))


def _generate_typed_cells(rng: Random) -> list:
    pools = [
        TIMESTAMP_TEXTS,
        NAME_TEXTS,
        NAME_TEXTS,
        NAME_TEXTS,
        METRIC_TEXTS,
        NUMBER_TEXTS,
        UNIT_TEXTS,
    ]
    return [rng.choice(pool) for pool in pools]


def _generate_load_readings(
    rng: Random, load_index: int, num_rows: int, null_load_interval: int = 3
) -> list[tuple]:
    null_choices = [None] if load_index % null_load_interval == 0 else []
    return [
        (
            f"load{load_index}",
            f"file{load_index // 2}.csv",
            row_num,
            rng.choice(
                [
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                    START + timedelta(microseconds=1),
                    *null_choices,
                ]
            ),
            rng.choice(
                ["ДОМ_NO5", f"NEW_{load_index}", f"NEW_{load_index}", " ", "", None]
            ),
            rng.choice([f"ITP_{load_index}", "", None]),
            rng.choice(
                [
                    "code_0",
                    "code_33",
                    "code_41",
                    "CODE_0",
                    f"new_{load_index // 2}",
                    "",
                    None,
                ]
            ),
            rng.choice([*METRICS, "", None]),
            rng.choice(
                [
                    1.0,
                    2.5,
                    0.0,
                    -0.0,
                    -20.0,
                    -50.5,
                    150.5,
                    200.0,
                    nan,
                    inf,
                    -inf,
                    *null_choices,
                ]
            ),
            rng.choice(["m3", "°C", "", *null_choices]),
        )
        for row_num in range(1, num_rows + 1)
    ]


def _generate_measurements(rng: Random, meter_ids: list[str]) -> list[tuple]:
    rows = []
    for meter_id in meter_ids:
        timestamps = [
            START + timedelta(hours=hour) for hour in range(96) if rng.random() < 0.85
        ]
        timestamps += rng.sample(
            [
                at("1969-12-31 23:30:00.5"),
                at("2024-12-29 21:00"),
                at("2025-03-22 00:59:59.999"),
            ],
            1,
        )
        value = 1.0
        for ts in sorted(timestamps):
            if rng.random() < 0.3:
                value = rng.choice(
                    [0.0, 1.0, 2.5, 3.5, 20.5, 40.0, -60.0, 1000.0] * 4
                    + [nan, inf, -inf]
                )
            inserted_at = rng.choice(
                [None, ts, ts + timedelta(days=3), ts - timedelta(days=1)]
            )
            rows.append((f"x{len(rows)}", meter_id, ts, value, inserted_at))
    rng.shuffle(rows)
    return rows


def _generate_files(rng: Random) -> list[tuple]:
    def generate_rows(count: int) -> list[list[str]]:
        return [
            [
                _random_timestamp(rng).isoformat(),
                *(
                    rng.choice(names)
                    for names in (
                        ["Дом №5", "Новый", ""],
                        ["ITP 1", "ITP 4", "itp 9", ""],
                    )
                ),
                rng.choice(["code 0", "code 33", "code 41", "Б/Н", "fresh", ""]),
                rng.choice(["Подача", "Обратка", ""]),
                rng.choice(["1,5", "2", "8", "inf"]),
                rng.choice(["м3", " "]),
            ]
            for _ in range(count)
        ]

    duplicate_csv = make_csv(*generate_rows(12))
    contents = {
        "raw/2025-04-09/a [1] 100%+.CSV": duplicate_csv,
        "raw/2025-04-09/я ХВС.xlsx": make_workbook(
            make_sheet_xml([HEADER, *generate_rows(15)])
        ),
        "raw/2025-04-10/copy.csv": duplicate_csv,
        "raw/2025-04-10/header only.csv": make_csv(),
        "raw/2025-04-10/totals.xlsx": make_workbook(
            make_sheet_xml([HEADER, *generate_rows(3), [], ["Итого"]])
        ),
        "raw/2025-04-12/notes.txt": b"notes",
        "raw/2025-04-13/cut.xlsx": make_workbook(
            make_sheet_xml([HEADER, *generate_rows(3)])
        )[:300],
        "raw/2025-04-13/old.xls": b"\xd0\xcf\x11\xe0",
        "raw/2025-04-13/windows.csv": "Дата;Значение".encode("cp1251"),
        "raw/2025-04-14/~$lock.xlsx": b"lock",
        "raw/2025-04-14/.hidden.csv": make_csv(*generate_rows(4)),
        "raw/2025-04-16/today.csv": make_csv(*generate_rows(20)),
        "raw/2025-04-16/nested/deep.csv": duplicate_csv,
        "raw/2025-02-30/impossible.csv": duplicate_csv,
        "loose.csv": duplicate_csv,
    }
    return [
        (path, _random_timestamp(rng), content) for path, content in contents.items()
    ]
