"""Small source tables of edge-case data that satisfy key constraints but few other rules.

All data is synthetic, including the person hashes and the corrupted text.
"""

import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from claimspan.sources.tables import CLAIMS_FEED
from tests.support import SPRING_ENTRY_WEEK, SUMMER_ENTRY_WEEK

SSN_IDS = [-5, 0, 2**40, *range(1, 158)]
COUNTIES = (
    ["001"] * 6 + ["003"] * 3 + ["005", "007", "187", "999", "01", "0011", "", None]
)
INDUSTRIES = ["722511"] * 5 + ["311111", "331110", "236115"] * 2
INDUSTRIES += ["621111", "510000", "0", "001234", "999999", "880000", "7", "", None]
OCCUPATIONS = ["35"] * 5 + [
    "11",
    "11",
    "47",
    "53",
    "NA",
    " 5",
    "",
    "Combined",
    "Unknown",
    None,
]
ENTRY_WEEKS = [SPRING_ENTRY_WEEK] * 5 + [
    SPRING_ENTRY_WEEK + timedelta(7),
    SUMMER_ENTRY_WEEK,
    SUMMER_ENTRY_WEEK + timedelta(7),
] * 2
ENTRY_WEEKS += [date(2019, 11, 2), None]
STORED_BATCHES = [
    date(2020, 5, 2),
    date(2020, 12, 5),
    date(2021, 3, 6),
    date(1999, 1, 2),
    None,
]

NUMBER_STRINGS = [
    "1",
    "2",
    "7",
    "007",
    " 12 ",
    "+3",
    "-4",
    "40000",
    "2147483648",
    "1.0",
    "1e2",
]
NUMBER_STRINGS += ["9" * 20, "\t5", "5\n", "- 5", "1_0", "\u0663", "NA", "", " ", None]
DATE_STRINGS = [
    "20210321",
    "20210228",
    "20200229",
    "20210320",
    "19691231",
    "15821010",
    "15000229",
]
DATE_STRINGS += [
    "20210229",
    "20201340",
    "00000101",
    "2020121",
    "20201205\n",
    "2020-1-5",
    "",
    None,
]
DATE_STRINGS += ["00990101", "99991231"]
WEEK_STRINGS = [
    "20200328",
    "20200404",
    "20200411",
    "20200425",
    "20200401",
    "20210102",
] * 6
BATCH_STRINGS = ["120520", "122620", "010921", "111820", "010199"] * 6
BATCH_STRINGS += ["133220", "10921", "022921", "122620 ", "", None]
FREE_TEXT_VALUES = [
    "Y",
    "y",
    "N",
    "NA",
    "",
    None,
    " lead",
    'a "b", c\\',
    "x\r\ny",
    "é😀" * 30,
    "\uffee",
]


def person_hash(person: int) -> str:
    return f"hash-{person}"


def _generate_claimant_attributes(rng: Random) -> dict:
    return {
        "byr_start_week": rng.choice(ENTRY_WEEKS),
        "birth_date": rng.choice(
            [date(1900, 1, 1), date(2021, 5, 5), None]
            + [date(1945, 1, 1) + timedelta(rng.randrange(23_000))] * 12
        ),
        "gender": rng.choice([1, 2, 1, 2, 0, None]),
        "race": rng.choice([1, 2, 3, 4, 5, 6, None]),
        "ethnicity": rng.choice([1, 2, 9, None]),
        "disability": rng.choice([1, 2, 2, -1]),
        "education": rng.choice([0, 1, 13, 14, 18, 19, 20, 21, 22, 23, 99, None]),
        "county_fips_code": rng.choice(COUNTIES),
        "naics_code": rng.choice(INDUSTRIES),
        "occupation_major_code": rng.choice(OCCUPATIONS),
        "program_type": rng.choice([1] * 30 + [2, None]),
        "sub_program_type": rng.choice([1] * 30 + [2, None]),
        "claim_type": rng.choice([1] * 20 + [2, None]),
        "date_filed": rng.choice([date(2020, 3, 22), date(2020, 6, 21), None]),
    }


def _generate_claim_weeks(rng: Random) -> list[dict]:
    records = []
    for ssn_id in [*SSN_IDS, 2**41]:
        attributes = _generate_claimant_attributes(rng)
        first_week = attributes["byr_start_week"] or SPRING_ENTRY_WEEK
        n_weeks = rng.choice([1, 3, 6, 12, 13, 14, 20, 28, 28, 70])
        day_offsets = {7 * week for week in range(n_weeks) if rng.random() < 0.97}
        day_offsets |= set(
            rng.sample([-21, -7, -3, 3, 88, 95, 900], rng.choice([0, 0, 0, 2]))
        )
        for day_offset in sorted(day_offsets):
            if rng.random() < 0.04:
                changed_column = rng.choice(sorted(attributes))
                attributes = {
                    **attributes,
                    changed_column: _generate_claimant_attributes(rng)[changed_column],
                }
            if (
                attributes["byr_start_week"] == SPRING_ENTRY_WEEK
                and rng.random() < 0.02
            ):
                attributes = {
                    **attributes,
                    "byr_start_week": SPRING_ENTRY_WEEK + timedelta(7),
                }
            pay = rng.choice([-50, 0, 300, 300, 300, 2**31 - 1, rng.randrange(900)])
            records.append(
                {
                    **attributes,
                    "ssn_id": ssn_id,
                    "week_end_date": first_week + timedelta(day_offset),
                    "certification_week": rng.choice(STORED_BATCHES),
                    "date_updated": rng.choice([date(2020, 12, 15), date(2021, 1, 19)]),
                    "total_pay": None if rng.random() < 0.005 else pay,
                }
            )
    return records


def _generate_claims_feed(rng: Random) -> list[dict]:
    date_columns = ["claimant_birth_date", "date_filed", "benefit_year_end"]
    text_columns = [
        "veteran_status",
        "city",
        "last_employer_name",
        "industry",
        "last_payment_indicator",
    ]
    hashes = [
        *map(person_hash, SSN_IDS[:25]),
        *["new"] * 12,
        "New",
        "new ",
        "😀",
        "",
        None,
    ]
    records = [dict.fromkeys(CLAIMS_FEED.columns)]
    for _ in range(500):
        record = {
            **{column: rng.choice(NUMBER_STRINGS) for column in CLAIMS_FEED.columns},
            **{column: rng.choice(DATE_STRINGS) for column in date_columns},
            **{column: rng.choice(FREE_TEXT_VALUES) for column in text_columns},
            "social_security_number": rng.choice(hashes),
            "week_end_date": rng.choice(WEEK_STRINGS + DATE_STRINGS),
            "week": rng.choice(BATCH_STRINGS),
        }
        near_duplicate = {**record, "industry": rng.choice(FREE_TEXT_VALUES)}
        records += rng.choice(
            [[record], [record], [record, record], [record, near_duplicate]]
        )
    return records


def _generate_wage_feed(rng: Random) -> list[dict]:
    hashes = [*map(person_hash, SSN_IDS[20:]), "new", "earner", "", None]
    employers = [*["large"] * 20, *map(str, range(40)), "1 ", "", None]
    records = []
    for _ in range(900):
        quarter = rng.choice([1, 2, 3, 4] * 6 + [7])
        cents = rng.choice(
            [rng.randrange(10**6)] * 20 + [0, -150_000, 100_000, 10**15, None]
        )
        record = {
            "ssn": rng.choice(hashes),
            "empr_no": rng.choice(employers),
            "year": rng.choice([2019] * 20 + [2018, None]),
            "quarter": rng.choice([quarter] * 20 + [1, None]),
            "file_quarter": quarter,
            "wage": None if cents is None else Decimal(cents) / 100,
        }
        conflicting_record = {**record, "wage": rng.choice([None, Decimal("1.50")])}
        records += rng.choice(
            [[record]] * 10 + [[record, record], [record, conflicting_record]]
        )
    return records


def _generate_holdout_scores(rng: Random) -> list[dict]:
    model_specs = {
        "smooth": (400, lambda: rng.random() ** 3),
        "tied": (
            150,
            lambda: rng.choice([0.0, 0.15, 0.8, 1.0, 1.5, -0.1, None, math.nan]),
        ),
        "tiny": (9, rng.random),
        "unscored": (30, lambda: rng.choice([None, math.nan])),
    }
    return [
        {
            "ssn_id": i - 10,
            "model": model,
            "label": 0 if model == "tiny" else rng.choice([0, 0, 1, 1, 2]),
            "predict_score": generate_score(),
        }
        for model, (n_rows, generate_score) in model_specs.items()
        for i in range(n_rows)
    ]


def _generate_county_spending(rng: Random) -> list[dict]:
    days = [date(2019, 12, 25) + timedelta(day_offset) for day_offset in range(380)]
    date_parts = [(day.year, day.month, day.day) for day in days]
    date_parts += [
        (2020, 2, 30),
        (2020, 13, 1),
        (0, 1, 1),
        (2020, 3, None),
        (None, 3, 18),
    ]
    return [
        {
            "county_fips": county,
            "year": year,
            "month": month,
            "day": day,
            "spend_all": None if rng.random() < 0.02 else rng.randrange(-5, 5) / 10,
        }
        for county in [17001, 17003, 17005, 17187, 17000, 18001, None]
        for year, month, day in date_parts
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case records for every source table, keyed by table name."""
    rng = Random(seed)
    regions = {
        17001: "North, Upper",
        17003: "South",
        17005: "South",
        17007: None,
        1701: "East",
    }
    sectors = {
        "72": "72",
        "31": "31-33",
        "33": "31-33",
        "23": "23",
        "62": "62",
        "51": None,
    }
    labor_force = {"001": 5000, "003": 0, "005": None, "009": 70}
    latitudes = {"001": "+41.25", "003": "", "005": "NaN"}
    return {
        "claim_weeks": _generate_claim_weeks(rng),
        "claims_feed": _generate_claims_feed(rng),
        "wage_feed": _generate_wage_feed(rng),
        "holdout_scores": _generate_holdout_scores(rng),
        "county_spending": _generate_county_spending(rng),
        "person_ids": [
            {"ssn_id": ssn_id, "ssn": person_hash(ssn_id)} for ssn_id in SSN_IDS
        ],
        "county_regions": [
            {"fips": fips, "region": name} for fips, name in regions.items()
        ],
        "industry_groups": [
            {
                "naics_maj_code": code,
                "naics_maj_code_rv": group,
                "naics_maj_desc_rv": f'"{code}\n',
            }
            for code, group in sectors.items()
        ],
        "occupation_codes": [
            {"system_occ_code": key, "occupation_major_code": code}
            for key, code in {7: "35", 12: None, -4: "11"}.items()
        ],
        "county_labor": [
            {"fips": fips, "year": year, "labor_force": size}
            for fips, size in labor_force.items()
            for year in [2018, 2019]
        ],
        "county_areas": [
            {
                "statefp": state,
                "countyfp": county,
                "name": f"County {county}",
                "intptlat": latitude,
                "intptlon": "-088.5000000",
                "geometry": b"\x00\x01\xff",
            }
            for county, latitude in latitudes.items()
            for state in ["17", "18"]
        ],
    }
