"""Generate small tables with nulls, duplicates, extreme values and skewed keys.

Hot keys account for a third of the rows. All data is synthetic, and much of it is
intentionally malformed.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from random import Random

from starloom.registry.layout import MEASURES, STAR
from tests.tables import INF, NAN

TEXTS = [
    None,
    "",
    " ",
    "\\N",
    'a"b',
    "a\tb",
    "a\r\nb",
    "back\\",
    "Ñ",
    "N\u0303",
    "～",
    "🚚",
]
TAX_IDS = [None, "", "0", *["2001"] * 8, *[f"20{n}" for n in range(10, 22)]]
NAMES = [
    *TEXTS,
    *["Andes S.A.", "ANDES SA", "ÁNDES SA"] * 3,
    *[f"FIRM {n}" for n in range(90)],
]
PLATES = [None, "", "S/N", "a1", "A1 ", *["A1"] * 22, *[f"P-{n}" for n in range(1, 40)]]
SERIALS = [*[None, "S/N", "0"] * 300, *[f"X{n}" for n in range(1, 100)]]
CLASSES = [None, "CAMION", "CAMION", "camion", "REMOLQUE"]
FUELS = [None, "", "DIESEL", "DIESEL", " diesel ", "DıESEL", "GNV\t", "Glp", "GASOLINA"]
INVALID_DATES = [
    None,
    "",
    "45000",
    "20230230",
    " 20230115",
    "20230115\n",
    "2023-01-15 24:00:00",
]
EDGE_CASE_DATES = [
    "00000101",
    "00010101",
    "1582-10-10",
    "2011-12-30",
    "88881231.0",
    "99991231",
]
CUTOFFS = [
    "20230331",
    "2023-03-31 10:00:00",
    "20230630.0",
    "2023-12-31",
    "20240630",
    "20241231",
]
TIMESTAMPS = [datetime(2023, 4, 2), datetime(2023, 4, 2, 23, 59), datetime(2024, 2, 29)]
COUNTS = [None, 0, 2, 2, 3, -1, 2**40]
SIZES = [None, NAN, INF, -INF, 0.0, -0.0, -3.5, 27000.0, *[n / 4 for n in range(4, 80)]]
TABLE_NAMES = [
    "dim_vehiculo",
    "DIM_VEHICULO",
    "dim_combustible",
    "a.b",
    "a\nb",
    "～",
    "🚚",
]
COLUMN_NAMES = ["id_combustible", "combustible", "PLACA", "100%s"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    specifications = [{}] + [
        {
            **{name: rng.choice(COUNTS) for name in ("n_asientos", "n_llantas")},
            **{name: rng.choice(SIZES) for name in MEASURES},
        }
        for _ in range(36)
    ]
    specifications += [{"alto": 0.0}, {"alto": -0.0}, {"alto": NAN}, {"ancho": 0.0}]
    return {
        "registry": _generate_registry(rng, specifications),
        **_generate_warehouse(rng, specifications),
        **_generate_catalog(rng),
        "orders": _generate_orders(rng),
    }


def _generate_company(rng: Random) -> dict:
    name = rng.choice(NAMES) if rng.random() < 0.1 else None
    return {"ruc": rng.choice(TAX_IDS), "razon_social": name}


def _generate_vehicle(rng: Random) -> dict:
    choices = {
        "placa": PLATES,
        "n_chasis": SERIALS,
        "n_motor": SERIALS,
        "clase": CLASSES,
    }
    return {
        name: rng.choice(values) for name, values in {**choices, "marca": TEXTS}.items()
    }


def _generate_registry(rng: Random, specifications: list[dict]) -> list[dict]:
    choice = rng.choice

    def generate_date_string() -> str | None:
        day = date(2022, 10, 1) + timedelta(rng.randrange(900))
        return choice(
            [
                *[f"{day:%Y%m%d}"] * 9,
                day.isoformat(),
                choice(INVALID_DATES),
                choice(EDGE_CASE_DATES),
            ]
        )

    rows = [
        {
            "row_id": n * 10**15,
            "src_file": choice(["a.xlsx", "a.xlsx", "A.xlsx", "b/ñ 1.xlsx"]),
            "received_at": choice(TIMESTAMPS),
            **_generate_company(rng),
            **_generate_vehicle(rng),
            "anio_fab": choice(
                [None, NAN, 0.0, -0.0, 1923.0, 2010.0, 2018.0, 2024.0, 9999.0]
            ),
            "tipo_servicio": choice([None, "CARGA", "CARGA", "PROPIO"]),
            "combustible": choice(FUELS),
            "fecha_resolucion": generate_date_string(),
            "vigencia_hasta": generate_date_string(),
            "fecha_de_corte": choice(
                [*CUTOFFS * 3, choice(INVALID_DATES), choice(EDGE_CASE_DATES)]
            ),
            "motivo_habilitac": choice(TEXTS),
            "n_ejes": choice([*COUNTS, NAN]),
            **choice(specifications),
        }
        for n in rng.sample(range(-300, 300), 400)
    ]
    duplicates = [{**row, "row_id": row["row_id"] + 1} for row in rows[:30]]
    redelivered = [
        {**row, "row_id": row["row_id"] + 2, "src_file": "c.xlsx"} for row in rows[:9]
    ]
    return rows + duplicates + redelivered


def _generate_warehouse(
    rng: Random, specifications: list[dict]
) -> dict[str, list[dict]]:
    choice = rng.choice

    def generate_time_member() -> dict:
        cutoff = choice([None, date(2023, 3, 31), date(2023, 6, 30)])
        return {
            "fecha_corte": cutoff,
            "anio": choice([None, 2023]),
            "mes": choice([None, 3]),
        }

    member_factories: list[Callable[[], dict]] = [
        lambda: _generate_company(rng),
        lambda: _generate_vehicle(rng),
        lambda: choice(specifications),
        lambda: {"combustible": choice(FUELS)},
        generate_time_member,
    ]
    tables = {}
    for dim, factory in zip(STAR.dimensions, member_factories):
        rows = [
            {dim.id_column: choice([*range(1, 60), 2**40]), **factory()}
            for _ in range(40)
        ]
        tables[dim.name] = rows + rows[:10]
    fact_rows = [
        {
            **{
                name: choice([*range(1, 70), *[5] * 35, 2**41])
                for name in STAR.id_columns
            },
            "id_combustible": choice([None, rng.randrange(1, 70)]),
            "permiso_oper": choice(TEXTS),
        }
        for _ in range(200)
    ]
    return {**tables, STAR.fact_name: fact_rows + fact_rows[:1] * 100}


def _generate_catalog(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    snapshots = [
        {
            "table_catalog": database,
            "captured_at": datetime(2024, month, 1),
            "table_schema": schema,
            "table_name": table,
        }
        for database in ("big", "Big", "a/b=c", "año")
        for month in rng.sample(range(1, 6), choice([1, 3, 4]))
        for schema in ("public", "Public")
        for table in rng.sample(TABLE_NAMES, 5)
    ]
    tables = [
        {**row, "table_type": choice([*["BASE TABLE"] * 4, "VIEW"])}
        for row in snapshots[3:]
    ]
    columns = [
        {
            **row,
            "column_name": name,
            "ordinal_position": choice([1, 2, 9, 10]),
            "data_type": choice(["text", "text", "bigint"]),
            "is_nullable": choice(["YES", "YES", "NO"]),
        }
        for row in snapshots
        for name in rng.sample(COLUMN_NAMES, rng.randrange(5))
    ]
    return {"info_tables": tables + tables[::3], "info_columns": columns + columns[::3]}


def _generate_orders(rng: Random) -> list[dict]:
    choice = rng.choice
    return [
        {
            "o_orderkey": key,
            "o_custkey": choice([None, 1, 1, 2, 3]),
            "o_orderstatus": choice([None, "F", "f"]),
            "o_totalprice": choice(SIZES),
            "o_orderdate": choice([None, *TIMESTAMPS]),
            "o_orderpriority": choice([None, "", "1-URGENT"]),
        }
        for key in rng.sample(range(-50, 50), 60)
    ]
