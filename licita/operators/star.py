"""The procurement star: eight dimensions and one fact over the latest award versions.

A dimension's members are the distinct attribute tuples of the input, compared as exact text with
null equal to null (so one buyer code with two spellings is two members, and an all-null tuple is
a member). Member ids run 1..N in the order of the smallest (process, award) pair carrying each
member; the time dimension is numbered by date. The fact gets each member id by a null-safe
left join on the whole tuple.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.functions.numbers import money, whole_number
from licita.functions.periods import calendar_parts
from licita.operators.joins import fits_broadcast, null_safe_on, small_side
from licita.operators.numbering import number_rows
from licita.schema import AWARD_KEY, COUNTER_FIELDS, FACT_COLUMNS, MONEY_FIELDS
from licita.session import materialise


@dataclass(frozen=True)
class Dimension:
    """A dimension: its name, id column and attribute columns (input name -> output name)."""

    name: str
    id_col: str
    attributes: dict[str, str] = field(default_factory=dict)

    @property
    def source_columns(self) -> list[str]:
        return list(self.attributes)


def _same(*cols: str) -> dict[str, str]:
    return {c: c for c in cols}


ENTITY = Dimension(
    "entidad",
    "entidad_id",
    _same(
        "codigo_entidad",
        "entidad",
        "ordenentidad",
        "codigo_pci",
        "nombre_de_la_unidad_de",
        "departamento_entidad",
        "ciudad_entidad",
    ),
)
SUPPLIER = Dimension(
    "proveedor",
    "proveedor_id",
    {
        "nit_del_proveedor_adjudicado": "nit",
        "nombre_del_proveedor": "nombre_del_proveedor",
        "departamento_proveedor": "departamento_proveedor",
        "ciudad_proveedor": "ciudad_proveedor",
    },
)
ENTITY_LOCATION = Dimension(
    "ubi_entidad", "ubi_entidad_id", _same("departamento_entidad", "ciudad_entidad")
)
SUPPLIER_LOCATION = Dimension(
    "ubi_proveedor", "ubi_proveedor_id", _same("departamento_proveedor", "ciudad_proveedor")
)
CATEGORY = Dimension("categoria", "categoria_id", _same("codigo_principal_de_categoria"))
MODALITY = Dimension(
    "modalidad", "modalidad_id", _same("modalidad_de_contratacion", "justificaci_n_modalidad_de")
)
CONTRACT_TYPE = Dimension(
    "tipo_contrato", "tipo_contrato_id", _same("tipo_de_contrato", "subtipo_de_contrato")
)
# The time dimension is keyed on the publication day, kept by the input as ``dia_publicacion``.
TIME = Dimension("tiempo", "tiempo_id", {"dia_publicacion": "fecha"})

TUPLE_DIMENSIONS = [
    ENTITY,
    SUPPLIER,
    ENTITY_LOCATION,
    SUPPLIER_LOCATION,
    CATEGORY,
    MODALITY,
    CONTRACT_TYPE,
]
# In the order of the fact's key columns.
ALL_DIMENSIONS = [
    ENTITY,
    SUPPLIER,
    TIME,
    ENTITY_LOCATION,
    SUPPLIER_LOCATION,
    CATEGORY,
    MODALITY,
    CONTRACT_TYPE,
]
DIMENSIONS_BY_NAME = {d.name: d for d in ALL_DIMENSIONS}


def with_publication_day(latest: DataFrame, published: str = "publicado") -> DataFrame:
    """Add ``dia_publicacion``, the calendar day of the parsed publication time."""
    return latest.withColumn("dia_publicacion", F.to_date(published))


def _grouping_id(columns: Sequence[str], grouped: Sequence[str]) -> int:
    """Spark's ``grouping_id()`` of one grouping set: a bit per column of ``columns``, the first
    column the most significant, set when the set does not group on that column."""
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in grouped)


def available_dimensions(latest: DataFrame) -> list[Dimension]:
    """The dimensions whose columns the input has. An archive without the supplier's tax id has no
    supplier dimension, for example, while the supplier's location stays."""
    return [d for d in ALL_DIMENSIONS if set(d.source_columns) <= set(latest.columns)]


def dimension_members(latest: DataFrame, dims: Sequence[Dimension]) -> DataFrame:
    """The distinct attribute tuples of every dimension in one table, with ``_set``, which tells the
    dimensions apart, and ``_first``, the smallest (process, award) pair carrying the member.

    One aggregation over grouping sets (a set per dimension) scans the input once and shuffles
    once, where an aggregation per dimension would scan it once per dimension. Partial
    aggregation runs map-side, so a member carried by a large share of the rows costs no more
    than any other. The grouping id tells the sets apart, so a null inside a set is a member of
    its own and not mistaken for a column the set leaves out.
    """
    columns = _columns(dims)
    for d in dims:
        missing = [c for c in d.source_columns if c not in latest.columns]
        if missing:
            raise ValueError(f"dimension {d.name} needs missing column(s): {', '.join(missing)}")
    first = F.min(F.struct(*[F.col(k) for k in AWARD_KEY])).alias("_first")
    sets = [d.source_columns for d in dims]
    return latest.groupingSets(sets, *columns).agg(first, F.grouping_id().alias("_set"))


def _columns(dims: Sequence[Dimension]) -> list[str]:
    return list(dict.fromkeys(c for d in dims for c in d.source_columns))


def _set_ids(dims: Sequence[Dimension]) -> dict[str, int]:
    columns = _columns(dims)
    return {d.name: _grouping_id(columns, d.source_columns) for d in dims}


def _numbered(members: DataFrame, dims: Sequence[Dimension]) -> dict[str, DataFrame]:
    """The dimensions of a table of members, all numbered together: tuples in order of the first award
    carrying them, observed (non-null) days in date order with their calendar parts."""
    sets, order = _set_ids(dims), []
    if TIME.name in sets:
        days = F.col("_set") == sets[TIME.name]
        members = members.where(~days | F.col("dia_publicacion").isNotNull())
        order = [F.when(days, F.col("dia_publicacion")).asc()]
    order += [F.col(f"_first.{k}").asc() for k in AWARD_KEY]
    numbered = materialise(number_rows(members, order, "_id", ["_set"]))
    return {d.name: _members_of(numbered.where(F.col("_set") == sets[d.name]), d) for d in dims}


def build_dimensions(
    latest: DataFrame, dims: Sequence[Dimension] = ALL_DIMENSIONS
) -> dict[str, DataFrame]:
    """Every dimension in ``dims`` over ``latest`` (one row per (process, award) pair), by name."""
    return _numbered(dimension_members(latest, dims), dims)


def extend_dimensions(latest: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ``stored`` dimensions with the members that only ``latest`` has. Stored members keep their
    ids; new ones follow the highest, in the order in which a new dimension would number them."""
    dims = [d for d in ALL_DIMENSIONS if d.name in stored]
    sets = _set_ids(dims)
    members = materialise(dimension_members(latest, dims))
    new = []
    for d in dims:
        found, side = members.where(F.col("_set") == sets[d.name]), member_side(stored[d.name], d).drop(d.id_col)
        same = null_safe_on(found, side, [(src, f"_m_{dst}") for src, dst in d.attributes.items()])
        new.append(found.join(small_side(side), same, "left_anti"))
    numbered = _numbered(reduce(DataFrame.unionByName, new), dims)
    highest = {d.name: stored[d.name].agg(F.coalesce(F.max(d.id_col), F.lit(0))).first()[0] for d in dims}
    return {
        d.name: stored[d.name].unionByName(
            numbered[d.name].withColumn(d.id_col, F.col(d.id_col) + highest[d.name])
        )
        for d in dims
    }


def _members_of(numbered: DataFrame, dim: Dimension) -> DataFrame:
    attributes = [F.col(src).alias(dst) for src, dst in dim.attributes.items()]
    rows = numbered.select(F.col("_id").alias(dim.id_col), *attributes)
    return rows.select("*", *[v.alias(k) for k, v in calendar_parts("fecha").items()]) if dim is TIME else rows


def build_dimension(latest: DataFrame, dim: Dimension) -> DataFrame:
    return build_dimensions(latest, [dim])[dim.name]


def member_side(dimension: DataFrame, dim: Dimension) -> DataFrame:
    """The dimension as a join side: the member id and the attributes, renamed apart."""
    return dimension.select(
        dim.id_col, *[F.col(dst).alias(f"_m_{dst}") for dst in dim.attributes.values()]
    )


def attach_key(rows: DataFrame, side: DataFrame, dim: Dimension) -> DataFrame:
    """Left-join ``rows`` to a dimension's ``side`` (see ``member_side``) on the whole attribute
    tuple, null matching null, adding the member id. A side not marked for broadcast goes
    through a shuffle join, where adaptive execution splits skewed keys (such as the all-null
    supplier of unawarded rows)."""
    pairs = [(src, f"_m_{dst}") for src, dst in dim.attributes.items()]
    joined = rows.join(side, null_safe_on(rows, side, pairs), "left")
    return joined.drop(*[f"_m_{dst}" for dst in dim.attributes.values()])


def typed_measures(rows: DataFrame) -> DataFrame:
    """Money as ``decimal(24,2)`` and counters as ``bigint``; text that fails becomes null."""
    casts = {c: money(c) for c in MONEY_FIELDS} | {c: whole_number(c) for c in COUNTER_FIELDS}
    return rows.withColumns({c: cast for c, cast in casts.items() if c in rows.columns})


def fact_table(latest: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One fact row per latest award version with typed measures and the member id of each of
    ``dimensions``; columns that the input lacks are left out.

    Dimensions proven small are broadcast and joined map-side. When one dimension is too large,
    the fact rows go through one shuffle join with it. When several are, each member id is
    looked up on a narrow projection of ``latest`` (the award key and that dimension's tuple)
    and the ids are joined back on the award key, unique and non-null per row of ``latest``: the wide fact rows are then
    shuffled once, on the award key, instead of once per large dimension.
    """
    dims = [d for d in ALL_DIMENSIONS if d.name in dimensions]
    sides = {d.name: member_side(dimensions[d.name], d) for d in dims}
    small = [d for d in dims if fits_broadcast(sides[d.name])]
    large = [d for d in dims if d not in small]
    rows = latest
    for dim in small:
        rows = attach_key(rows, F.broadcast(sides[dim.name]), dim)
    if len(large) == 1:
        rows = attach_key(rows, sides[large[0].name], large[0])
    elif large:
        for dim in large:
            narrow = latest.select(*AWARD_KEY, *dim.source_columns)
            ids = attach_key(narrow, sides[dim.name], dim).select(*AWARD_KEY, dim.id_col)
            rows = rows.join(ids, AWARD_KEY, "left")
    return typed_measures(rows).select(*[c for c in FACT_COLUMNS if c in rows.columns])


def integrity_report(
    latest: DataFrame, fact: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Per dimension: members, whether ids are exactly 1..members, fact rows with a null key,
    fact keys without a member, and fact rows whose member's attributes differ (null-safe) from
    the row's own attributes."""
    keyed = fact.select(*AWARD_KEY, *[d.id_col for d in ALL_DIMENSIONS])
    own = latest.select(
        *[F.col(k).alias(f"_f_{k}") for k in AWARD_KEY],
        *sorted({c for d in ALL_DIMENSIONS for c in d.source_columns}),
    )
    rows = keyed.join(
        own, null_safe_on(keyed, own, [(k, f"_f_{k}") for k in AWARD_KEY]), "inner"
    )
    shapes, counts = [], []
    for dim in ALL_DIMENSIONS:
        members = dimensions[dim.name]
        shapes.append(
            members.agg(
                F.count(F.lit(1)).alias("miembros"),
                F.min(dim.id_col).alias("_lo"),
                F.max(dim.id_col).alias("_hi"),
                F.count_distinct(dim.id_col).alias("_ids"),
            ).withColumn("dimension", F.lit(dim.name))
        )
        # The member's attributes as one column, so that all dimensions are attached to the same rows.
        own_values = F.struct(*[F.col(src).alias(dst) for src, dst in dim.attributes.items()])
        member, found = f"_m_{dim.name}", F.col(f"_m_{dim.name}").isNotNull()
        side = members.select(dim.id_col, F.struct(*dim.attributes.values()).alias(member))
        rows = rows.join(small_side(side), dim.id_col, "left")
        counts.append(
            F.struct(
                F.lit(dim.name).alias("dimension"),
                F.count_if(F.col(dim.id_col).isNull()).alias("claves_nulas"),
                F.count_if(F.col(dim.id_col).isNotNull() & ~found).alias("huerfanas"),
                F.count_if(found & ~F.col(member).eqNullSafe(own_values)).alias("discrepancias"),
            )
        )
    shape = reduce(DataFrame.unionByName, shapes)
    check = rows.agg(F.array(*counts).alias("c")).select(F.inline("c"))
    dense = (F.col("miembros") == 0) | (
        (F.col("_lo") == 1) & (F.col("_hi") == F.col("miembros")) & (F.col("_ids") == F.col("miembros"))
    )
    return shape.join(check, "dimension").select(
        "dimension",
        "miembros",
        dense.alias("ids_densos"),
        "claves_nulas",
        "huerfanas",
        "discrepancias",
    )
