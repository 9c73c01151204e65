"""Small edge-case datasets with ties, nulls, duplicates, cycles, boundary times and a hot key each.

All people, addresses and files are synthetic test data, and much of the text is intentionally
malformed.
"""

from datetime import date, timedelta
from random import Random

from tests.helpers import parse_timestamp

ONE_MICROSECOND = timedelta(microseconds=1)

CUSTOMER_IDS = [None, "", "C1", "c1 ", "ç1", "😀", "￮", *(f"c{n}" for n in range(40))]
NAMES = [
    *(
        None,
        "",
        "Ann Lee",
        "ann lee",
        " Bo  ",
        "Lee, Ann",
        'Cy "Z" O\'Neil',
        '"',
        "カナ 😀",
    ),
    *(
        "two\nlines",
        "carriage\rreturn",
        "both\r\nends\r",
        "back\\slash\\",
        "#hash",
        "\ttab\t",
    ),
    *("\0nul\0", "\ufeffmark", "\\N", "null", '""', "long " * 2000),
]
EMAILS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "@",
        "a@",
        "ann@x.example",
        " ANN@x.example ",
        "anm@x.example",
    ),
    *(
        "an@x.example",
        "annn@x.example",
        "nan@x.example",
        "ann@x.exampl",
        "é😀@x",
        "é😁@x",
        "e😀@x",
    ),
]
SEGMENTS = [
    None,
    "",
    " ",
    "SMB",
    " smb ",
    "SMB\t",
    "Enterprise",
    "startup",
    "mid-market",
    "a  bC",
]
AMOUNTS = [
    *(
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -0.0,
        -5.0,
        0.004,
        0.005,
        1.005,
    ),
    *(100.0, 100.004, 500.0, 1000.0, 5000.0, 5000.01, 99999999.99, 99999999.995, 1e300),
]
STATUSES = [
    None,
    "",
    "Completed",
    "completed ",
    "returned",
    "cancelled",
    "pending",
    "pending",
]
LOAD_TIMES = [
    *(
        parse_timestamp("02-12 23:05"),
        parse_timestamp("02-22"),
        parse_timestamp("03-01") - ONE_MICROSECOND,
        parse_timestamp("03-01"),
        parse_timestamp("03-01 07:00"),
    ),
    *(
        parse_timestamp("03-08"),
        parse_timestamp("03-08") + ONE_MICROSECOND,
        parse_timestamp("03-09 23:30"),
        parse_timestamp("03-25"),
        parse_timestamp("03-31"),
    ),
]
FILE_SUFFIXES = [
    "20250212.csv",
    "20250301.csv",
    "20250301_b.csv",
    "20250309",
    "20250230.csv",
    "x",
]
JOB_IDS = ["900000000000101", "900000000000202", "j3", "j4", ""]
FLOW_IDS = ["f10a0000-0000-4000-8000-000000000001", "f2", "j3", "f4"]
DEFINITION_NAMES = [
    None,
    "ETL",
    "ETL Orchestration",
    "Orchestration ETL",
    "etl",
    "日次 ETL v2",
]
RESULT_STATES = [
    None,
    None,
    "SUCCEEDED",
    "SUCCEEDED",
    "FAILED",
    "TIMED_OUT",
    "CANCELLED",
    "failed",
]
TRIGGERS = [None, "CRON", "CRON", "cron"]
TASK_KEYS = ["a", "b", "c", "d", "e", "f", "A"]

CUSTOMER_HEADER = "customer_id,name,email,segment"
ORDER_HEADER = "order_id,customer_id,amount,status,order_date"
FILES = {
    ("customers_1.csv", "03-11"): [CUSTOMER_HEADER, "c1,Ann,a@x,smb", "c2,Bo,b@x,"],
    ("customers_1.csv", "03-22"): [CUSTOMER_HEADER, "c1,Rewritten,,smb"],
    ("customers_2.csv", "03-20 23:59"): [
        *(
            "",
            "   ",
            "email,customer_id,email,,Name",
            "c@x,c3,second,extra,Cy",
            "\t",
            "",
        ),
        *(
            '"d,d"@x,c4',
            "email,customer_id,email,,Name",
            " e@x , c5 ,,,,,surplus",
            "f@x,c6\r",
        ),
    ],
    ("customers_ü +%41 [1]{a}.csv", "03-22 23:00"): [
        "customer_id,email",
        "c7,g@x",
        "c2,",
    ],
    ("customers_.csv", "03-21"): ["", "  "],
    ("orders_1.csv", "03-11"): [ORDER_HEADER, "gone,c1,1,completed,2025-03-01"],
    ("orders_1.csv", "03-12"): [
        ORDER_HEADER,
        "o1,c1,7,completed,",
        "o13,c1,8,completed,",
    ],
    ("orders_6.csv", "03-12"): [
        *(
            ORDER_HEADER,
            "o1,c1,10.005,completed,2025-03-01",
            "o1,c1,10.005,completed,2025-03-01",
        ),
        *(
            "o2,c1,1e3,completed,2025-3-1",
            "o3,c2, 5,completed,",
            "o4,c3,5.,completed,2025-02-30",
        ),
        *(
            "o5,c3,007,completed,2025-02-30",
            "o6,c3,-0,,2025-03-01 ",
            "o7,c3",
            ",,,,",
            ",,,,,",
        ),
        *("o8,c7,٣,completed,2025-03-01", "o9,c7,9,completed,2024-02-29"),
        "o10,c1,9,x,2025-03-01\r",
    ],
    ("orders_1.csv", "03-25"): [
        ORDER_HEADER + ",Amount",
        "o1,c1,99,completed,2025-03-02,capital",
    ],
    ("orders_2.csv", "03-13"): [
        "amount,order_id,customer_id,status",
        "3,o11,c2,completed",
    ],
    ("orders_2.csv", "03-25 08:00"): [
        "order_id,amount,customer_id,status",
        "o11,3.0,c2,completed",
    ],
    ("orders_3.csv", "03-20"): [
        "order_id,channel,Channel,a.b `c`,_source_file,,channel, status,file_name,header,日",
        "o12,web,WEB,dots,lineage,nameless,again,padded,n,h,day",
        ",shop",
    ],
    ("orders_0.csv", "03-21"): [
        ORDER_HEADER + ",discount,7",
        "o9,c1,20,completed,2025-03-03,0.5,8",
    ],
    ("orders_4.csv", "03-25 23:59"): [ORDER_HEADER],
    ("Orders_5.csv", "03-30"): [ORDER_HEADER, "no,c1,1,completed,2025-03-01"],
    ("orders_5.csv.gz", "03-30"): [ORDER_HEADER, "no,c1,1,completed,2025-03-01", ""],
    ("notes 10:30.txt", "03-12"): ["a stray"],
    ("orders_10:30.csv", "03-22"): [ORDER_HEADER, "o14,c1,2,completed,2025-03-04"],
    ("orders_marked.csv", "03-13"): [
        "\ufeff" + ORDER_HEADER,
        "\ufeffo15,c1,3,completed,",
    ],
    ("_notes", "03-30"): ["hidden", "from Spark"],
    (".notes", "03-30"): [""],
}
EVOLVING_FILES = {
    ("orders_1.csv", "01-05"): [
        "order_id,code,price,day,big,late,never,it's.a `${env:HOME}`",
        "o1,007,1,2025-01-01,9223372036854775807,,,x",
        ",-3,2,2024-02-29,1",
    ],
    ("orders_2.csv", "02-01"): [
        "late,price,big,order_id,price",
        "5,2.50,9223372036854775808,o2,no",
    ],
    ("orders_3.csv", "01-20"): ["order_id,draft", "o3,gone"],
    ("orders_3.csv", "03-01"): [
        "order_id,code,Code,price,day",
        "o3,A7,1.5,3,",
        "o3,A7,1.5,3,",
    ],
    ("customers_1.csv", "02-10"): ["customer_id,code,amount,day", "c1,8,9,2025-02-30"],
    ("orders_3.csv.draft", "03-01"): ["order_id,draft", "o3,gone"],
}


def _build_archive_rows(files: dict) -> list[tuple]:
    return [
        (file_name, parse_timestamp(landed_at), line_number * line_number, text)
        for (file_name, landed_at), lines in files.items()
        for line_number, text in reversed(list(enumerate(lines, 1)))
    ]


def generate_edge_case_datasets(seed: int) -> dict[str, list[tuple]]:
    """Return edge-case rows for every dataset, keyed by dataset name."""
    rng = Random(seed)
    choice = rng.choice

    def skewed_choice(common_value, other_values, probability=0.35):
        return common_value if rng.random() < probability else choice(other_values)

    def add_duplicates(rows):
        rows = [*rows, *rng.choices(rows, k=len(rows) // 5)]
        return rng.sample(rows, len(rows))

    def make_timestamp():
        base_time = choice(
            [
                parse_timestamp("02-28 15:00"),
                parse_timestamp("03-01 12:00"),
                parse_timestamp("03-09 09:00"),
                parse_timestamp("03-30 12:00"),
            ]
        )
        offset = timedelta(
            hours=choice([0, 0, 1, 2, 8, 22, 24]), minutes=choice([0, 0, 15, 40])
        )
        return base_time + offset + choice([-1, 0, 0, 0, 1]) * ONE_MICROSECOND

    def make_period():
        start = make_timestamp()
        return start, start + timedelta(minutes=choice([-5, 0, 15, 60, 60, 120]))

    def make_raw_rows(feed, records):
        files = [f"{feed}_{suffix}" for suffix in FILE_SUFFIXES]
        return add_duplicates(
            [
                (*row, choice(files), choice(LOAD_TIMES))
                for row in add_duplicates(records)
            ]
        )

    def make_customer():
        email = skewed_choice(
            skewed_choice("none@x", [f"p{n}@x" for n in range(200)], 0.2), EMAILS, 0.8
        )
        return (
            skewed_choice("c0", CUSTOMER_IDS, 0.1),
            skewed_choice("Ann Lee", NAMES),
            email,
            choice(SEGMENTS),
        )

    def make_order():
        order_id = skewed_choice("o0", [None, "", *(f"o{n}" for n in range(300))], 0.2)
        amount = skewed_choice(float(rng.randint(95, 105)), AMOUNTS, 0.7)
        order_date = date(2025, 3, 31) - timedelta(
            days=choice([-1, 0, 7, 8, 30, 31, *range(60)])
        )
        status = skewed_choice("completed", STATUSES, 0.55)
        customer_id = skewed_choice("c0", [*CUSTOMER_IDS, "?"])
        return (
            order_id,
            customer_id,
            amount,
            status,
            skewed_choice(None, [order_date], 0.1),
        )

    def make_job_run():
        run_id = skewed_choice(0, range(150), 0.15)
        job_id = skewed_choice(
            JOB_IDS[0 if run_id < 50 else run_id % len(JOB_IDS)], JOB_IDS, 0.95
        )
        parent_run_id = skewed_choice(
            None, [run_id - 1] * 12 + [run_id, run_id + 1, run_id // 2, 999], 0.3
        )
        return (
            run_id,
            job_id,
            *make_period(),
            choice(RESULT_STATES),
            choice(TRIGGERS),
            parent_run_id,
        )

    def make_task_run():
        run_id = skewed_choice(0, range(60), 0.15)
        job_id = JOB_IDS[0 if run_id < 20 else run_id % len(JOB_IDS)]
        result_state = skewed_choice("SUCCEEDED", [*RESULT_STATES, "SKIPPED"])
        seconds = choice([None, -3, 0, 7, 79, 80, 99, 100, 101])
        return (
            run_id,
            job_id,
            choice(TASK_KEYS),
            choice([None, 1, 2]),
            *make_period(),
            result_state,
            seconds,
        )

    def make_job_task(job_id, task_index):
        candidate_keys = TASK_KEYS if job_id in ("j3", "j4") else TASK_KEYS[:task_index]
        upstream_keys = skewed_choice(
            None,
            [rng.choices([*candidate_keys, *candidate_keys, None, "gone"], k=2), []],
            0.1,
        )
        return (
            job_id,
            TASK_KEYS[task_index],
            upstream_keys,
            choice([None, 0, -1, 99, 100, 100, 2**31 - 1]),
        )

    def make_usage_record(record_id):
        start = make_timestamp()
        owner_ids = {
            "job_id": choice([None, *JOB_IDS]),
            "dlt_pipeline_id": skewed_choice(None, FLOW_IDS, 0.6),
        }
        quantity = choice([None, 0, 1, -2, 999_999_999_999])
        recorded_at = (
            start
            + timedelta(hours=choice([1, 48, 48, 400]))
            + choice([0, 1]) * ONE_MICROSECOND
        )
        run_id = choice([None, *range(150)])
        record_type = choice([None, "ORIGINAL"])
        metadata = skewed_choice(None, [owner_ids], 0.1)
        return (
            record_id,
            start.date(),
            start,
            quantity,
            metadata,
            run_id,
            record_type,
            recorded_at,
        )

    def make_change_events(ids):
        return sorted(
            {
                (entity_id, make_timestamp())
                for entity_id in ids
                for _ in range(rng.randint(1, 5))
            }
        )

    schedules = [None, -1, 0, 0, 8, 21, 21, 23, 24]
    return {
        "raw_customers": make_raw_rows(
            "customers", [make_customer() for _ in range(140)]
        ),
        "raw_orders": make_raw_rows("orders", [make_order() for _ in range(500)]),
        "landing_lines": _build_archive_rows(FILES),
        "evolving_lines": _build_archive_rows(EVOLVING_FILES),
        "job_versions": add_duplicates(
            [
                (
                    job_id,
                    choice(DEFINITION_NAMES),
                    changed_at,
                    choice(schedules),
                    choice([None, 0, 1, 3, 9]),
                )
                for job_id, changed_at in make_change_events([*JOB_IDS[:-1], "idle"])
            ]
        ),
        "job_tasks": [
            make_job_task(job_id, task_index)
            for job_id in JOB_IDS[:-1]
            for task_index in range(len(TASK_KEYS) - 1)
        ],
        "job_runs": add_duplicates([make_job_run() for _ in range(300)]),
        "task_runs": add_duplicates([make_task_run() for _ in range(600)]),
        "flow_versions": add_duplicates(
            [
                (flow_id, choice(DEFINITION_NAMES), changed_at)
                for flow_id, changed_at in make_change_events([*FLOW_IDS[:-1], "idle"])
            ]
        ),
        "flow_updates": add_duplicates(
            [
                (
                    choice(range(40)),
                    skewed_choice(FLOW_IDS[0], FLOW_IDS),
                    *make_period(),
                    result_state,
                    choice([None, True]),
                )
                for result_state in rng.choices(
                    [None, "COMPLETED", "COMPLETED", "FAILED"], k=60
                )
            ]
        ),
        "billing_usage": [make_usage_record(record_id) for record_id in range(300)],
    }
