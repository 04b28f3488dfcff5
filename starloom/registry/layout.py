"""Source column and star schema definitions for the road-freight vehicle registry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql.types import StructType

from starloom.plans.layout import Dimension, Star

# Sheet columns, in source order, mapped to their accepted workbook headers.
SHEET_HEADERS = {
    "ruc": ("RUC",),
    "razon_social": ("RAZON_SOCIAL",),
    "placa": ("PLACA",),
    "anio_fab": ("ANIO_FAB",),
    "n_chasis": ("N_CHASIS",),
    "n_motor": ("N_MOTOR",),
    "marca": ("MARCA",),
    "tipo_servicio": ("TIPO_SERVICIO", "SERVICIO"),
    "clase": ("CLASE",),
    "combustible": ("COMBUSTIBLE",),
    "fecha_resolucion": ("FECHA RESOLUCION", "FECHA_RESOLUCION"),
    "vigencia_hasta": ("VIGENCIA HASTA", "VIGENCIA_HASTA"),
    "fecha_de_corte": ("FECHA DE CORTE", "FECHA_CORTE"),
    "motivo_habilitac": ("MOTIVO_HABILITAC", "PERMISO_OPER"),
    "n_ejes": ("N_EJES",),
    "n_asientos": ("N_ASIENTOS",),
    "n_llantas": ("N_LLANTAS",),
    "carga_util": ("CARGA_UTIL",),
    "p_seco": ("P_SECO",),
    "p_bruto": ("P_BRUTO",),
    "largo": ("LARGO",),
    "ancho": ("ANCHO",),
    "alto": ("ALTO",),
}
SHEET_COLUMNS = tuple(SHEET_HEADERS)

# Sheet columns that are renamed in the warehouse.
WAREHOUSE_NAMES = {
    "tipo_servicio": "servicio",
    "fecha_de_corte": "fecha_corte",
    "motivo_habilitac": "permiso_oper",
}
CLEAN_COLUMNS = tuple(WAREHOUSE_NAMES.get(name, name) for name in SHEET_COLUMNS)

# Permit start date, permit expiry date and snapshot (cut-off) date.
DATE_COLUMNS = ("fecha_resolucion", "vigencia_hasta", "fecha_corte")
# Sentinel that offices enter for permits with no expiry, and its parsed date.
OPEN_END_SENTINEL = 88881231
OPEN_END = date(8888, 12, 31)
# Build year and the axle, seat and tyre counts.
INTEGER_COLUMNS = ("anio_fab", "n_ejes", "n_asientos", "n_llantas")
# Payload, empty weight and gross weight in tonnes; length, width and height in metres.
MEASURES = ("carga_util", "p_seco", "p_bruto", "largo", "ancho", "alto")
SPECIFICATIONS = ("n_asientos", "n_llantas", *MEASURES)
MANDATORY_COLUMNS = SHEET_COLUMNS[: SHEET_COLUMNS.index("n_ejes")]

# Unique ID in ingestion order; determines which row is "first" when deduplicating.
ROW_ID = "row_id"
# Columns that identify a single delivery of a source file.
DELIVERY = ("src_file", "received_at")

COMPANY = Dimension("dim_empresa", "id_empresa", keys=("ruc", "razon_social"))
VEHICLE = Dimension(
    "dim_vehiculo",
    "id_vehiculo",
    keys=("placa",),
    attributes=("anio_fab", "n_chasis", "n_motor", "marca", "servicio", "clase"),
)
SPECIFICATION = Dimension(
    "dim_caracteristicas_tecnicas",
    "id_caracteristicas_tecnicas",
    keys=SPECIFICATIONS,
    keys_optional=True,
)
FUEL = Dimension(
    "dim_combustible", "id_combustible", keys=("combustible",), null_is_member=False
)
TIME = Dimension(
    "dim_tiempo",
    "id_tiempo",
    keys=DATE_COLUMNS,
    derived={"anio": "bigint(year(fecha_corte))", "mes": "bigint(month(fecha_corte))"},
)
FACT = "hecho_vehiculo_carga"
STAR = Star(
    dimensions=(COMPANY, VEHICLE, SPECIFICATION, FUEL, TIME),
    fact_name=FACT,
    fact_columns=(
        "id_tiempo",
        "id_empresa",
        "id_vehiculo",
        "id_caracteristicas_tecnicas",
        "id_combustible",
        "permiso_oper",
    ),
)


def column_type(name: str) -> str:
    """Return the SQL type of a cleaned or warehouse column."""
    if name in (*STAR.id_columns, *INTEGER_COLUMNS, *TIME.derived, ROW_ID, "sheet_row"):
        return "bigint"
    if name in MEASURES:
        return "double"
    return "date" if name in DATE_COLUMNS else "string"


def schema_of(names: Sequence[str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"{name} {column_type(name)}" for name in names)
    )


def raw_schema() -> StructType:
    """Return the raw registry schema, with sheet dates as strings and sheet numbers as doubles."""
    numeric_cols = (*INTEGER_COLUMNS, *MEASURES)
    ddl = ", ".join(
        f"{c} {'double' if c in numeric_cols else 'string'}" for c in SHEET_COLUMNS
    )
    return StructType.fromDDL(
        f"row_id bigint, src_file string, received_at timestamp_ntz, {ddl}"
    )


def warehouse_schemas() -> dict[str, StructType]:
    """Return the schemas of the six warehouse tables, in load order."""
    return {name: schema_of(STAR.columns_of(name)) for name in STAR.table_names}
