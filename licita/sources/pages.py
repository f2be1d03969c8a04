"""Raw paged API responses -> records.

Each response of a period download is one row: the period, the offset and attempt of the
request, the HTTP status and the body. A request may have failed before succeeding, and a page
may be stored twice; per request the status-200 response with the highest attempt (ties to the
smallest page id) is the one whose body counts. Its JSON array holds one object per record, with
every value as text; keys with null values are omitted, and a record may carry a nested ``geo``
point.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from licita.functions.nested import variant_text
from licita.operators.joins import small_side
from licita.schema import AWARD_KEY, GEO_FIELD, SOURCE_FIELDS

REQUEST = ["periodo", "desplazamiento"]

# Declared record schema: every source field as text, the point kept as raw JSON text.
RECORD_SCHEMA = StructType(
    [StructField(c, StringType()) for c in SOURCE_FIELDS] + [StructField(GEO_FIELD, StringType())]
)
RECORD_ARRAY = ArrayType(RECORD_SCHEMA)
# Records as key -> raw text maps, for questions about which keys were delivered.
RECORD_MAPS = ArrayType(MapType(StringType(), StringType()))
GEO_SCHEMA = StructType(
    [StructField("type", StringType()), StructField("coordinates", ArrayType(StringType()))]
)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_record_array(body: str) -> Column:
    """Whether a text is one complete JSON array of objects, with nothing but blanks around it.

    Spark's readers stop at the end of the first value and take what comes before a cut, so the text
    is also read inside another array, which shows both.
    """
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    elements = F.from_json(body, "array<map<string,string>>", STRICT_JSON)
    whole = alone & F.json_array_length(body).isNotNull() & F.forall(elements, lambda e: e.isNotNull())
    return F.coalesce(whole, F.lit(False))


def successful(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("estado_http") == 200)


def _best_of(pages: DataFrame, counts: Column) -> DataFrame:
    """The pages for which ``counts`` holds and no other such page of the request has a higher attempt
    (or the same and a smaller id).

    Pages are ranked by ids and attempts alone. The few that were superseded are then left out by id, so
    bodies stay where they are read.
    """
    w = Window.partitionBy(*REQUEST).orderBy(F.col("intento").desc(), F.col("pagina_id").asc())
    ranked = pages.where(counts).select(*REQUEST, "intento", "pagina_id")
    superseded = ranked.withColumn("_rank", F.row_number().over(w)).where("_rank > 1").select("pagina_id")
    return pages.where(counts).join(small_side(superseded), "pagina_id", "left_anti").select(pages.columns)


def best_responses(pages: DataFrame) -> DataFrame:
    """Per request, the status-200 response with the highest attempt, ties to smallest page id."""
    return _best_of(pages, F.col("estado_http") == 200)


def best_complete_responses(pages: DataFrame) -> DataFrame:
    """Like ``best_responses`` among those whose body is one complete array of records."""
    return _best_of(pages, (F.col("estado_http") == 200) & is_record_array("cuerpo"))


def compact_geo(raw: Column) -> Column:
    """A GeoJSON point as compact text with keys in the order type, coordinates; the
    coordinates keep the digits as delivered."""
    g = F.from_json(raw, GEO_SCHEMA)
    return F.when(
        g.isNotNull(),
        F.concat(
            F.lit('{"type":'),
            F.when(g["type"].isNull(), F.lit("null")).otherwise(
                F.concat(F.lit('"'), g["type"], F.lit('"'))
            ),
            F.lit(',"coordinates":'),
            F.when(g["coordinates"].isNull(), F.lit("null")).otherwise(
                F.concat(F.lit("["), F.array_join(g["coordinates"], ","), F.lit("]"))
            ),
            F.lit("}"),
        ),
    )


def records(responses: DataFrame) -> DataFrame:
    """One row per element of each response body: the request, ``posicion`` (0-based),
    ``pagina_id`` and the declared fields as delivered text, ``geo`` as compact JSON text.
    Error bodies and empty arrays give no rows."""
    exploded = responses.select(
        *REQUEST,
        "pagina_id",
        F.posexplode(F.from_json("cuerpo", RECORD_ARRAY)).alias("posicion", "r"),
    )
    return exploded.select(
        *REQUEST,
        F.col("posicion").cast("int").alias("posicion"),
        "pagina_id",
        *[F.col("r")[c].alias(c) for c in SOURCE_FIELDS],
        compact_geo(F.col("r")[GEO_FIELD]).alias(GEO_FIELD),
    )


def record_maps(responses: DataFrame) -> DataFrame:
    """One row per record as a key -> raw text map, with the request and page id."""
    return responses.select(
        *REQUEST,
        "pagina_id",
        F.posexplode(F.from_json("cuerpo", RECORD_MAPS)).alias("posicion", "r"),
    )


def ingest_report(pages: DataFrame) -> DataFrame:
    """One row per period: 'fallido' when a request never got a 200 response, else 'vacio'
    without records, else 'guardado'; records, successful requests, non-200 responses and the
    status of the latest failed response."""
    ok = F.col("estado_http") == 200
    per_request = pages.groupBy(*REQUEST).agg(F.max(ok.cast("int")).alias("_ok"))
    best = best_responses(pages).select(
        *REQUEST, F.coalesce(F.json_array_length("cuerpo"), F.lit(0)).alias("_n")
    )
    requests = per_request.join(best, REQUEST, "left")
    by_request = requests.groupBy("periodo").agg(
        F.count_if(F.col("_ok") == 0).alias("_fallidas"),
        F.count_if(F.col("_ok") == 1).alias("paginas"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("registros"),
    )
    failures = pages.where(~ok).groupBy("periodo").agg(
        F.count(F.lit(1)).alias("reintentos"),
        F.max_by("estado_http", F.struct("recibido_en", "pagina_id")).alias("ultimo_error"),
    )
    estado = (
        F.when(F.col("_fallidas") > 0, "fallido")
        .when(F.col("registros") == 0, "vacio")
        .otherwise("guardado")
    )
    return by_request.join(failures, "periodo", "left").select(
        "periodo",
        estado.alias("estado"),
        "registros",
        "paginas",
        F.coalesce(F.col("reintentos"), F.lit(0)).alias("reintentos"),
        F.col("ultimo_error").cast("int").alias("ultimo_error"),
    )


def edge_repeats(responses: DataFrame) -> DataFrame:
    """Records delivered two or more times within one period download (equal as JSON values, key
    order ignored at every level): process and award ids, occurrences and page offsets."""
    # A variant writes its keys in order and keeps numbers apart from text.
    texts = F.transform(F.from_json("cuerpo", "array<variant>"), lambda v: F.to_json(v))
    both = F.zip_with(
        F.from_json("cuerpo", RECORD_MAPS),
        texts,
        lambda r, text: F.struct(r.alias("r"), text.alias("_rec")),
    )
    recs = responses.select(*REQUEST, F.inline(both))
    return (
        recs.groupBy("periodo", "_rec")
        .agg(
            F.first(F.col("r")["id_del_proceso"]).alias("id_del_proceso"),
            F.first(F.col("r")["id_adjudicacion"]).alias("id_adjudicacion"),
            F.count(F.lit(1)).alias("veces"),
            F.array_sort(F.collect_set("desplazamiento")).alias("desplazamientos"),
        )
        .where(F.col("veces") > 1)
        .drop("_rec")
    )


def field_differences(responses: DataFrame) -> DataFrame:
    """One row per award (both ids present) delivered in two or more records: their number and the
    sorted names of the fields, nested ones included, with two or more different values among them.

    Every delivered key counts, declared or not. A missing or null field is no difference; nested values
    are compared by content.
    """
    record = F.explode(F.from_json("cuerpo", "array<map<string,variant>>")).alias("r")
    keys = [F.variant_get(F.col("r")[k], "$", "string").alias(k) for k in AWARD_KEY]
    records = responses.select(record).select(*keys, "r").where(" and ".join(f"{k} is not null" for k in AWARD_KEY))
    # The empty name stands for the record itself, to count it once.
    others = F.map_filter("r", lambda k, _: ~k.isin(*AWARD_KEY, ""))
    fields = F.map_concat(others, F.create_map(F.lit(""), F.lit(None).cast("variant")))
    values = records.select(*AWARD_KEY, F.explode(fields).alias("campo", "v")).select(
        *AWARD_KEY, "campo", F.when(~F.is_variant_null("v"), variant_text(F.col("v"))).alias("v")
    )
    by_field = values.groupBy(*AWARD_KEY, "campo").agg(
        F.count(F.lit(1)).alias("n"), (F.min("v") != F.max("v")).alias("difiere")
    )
    return by_field.groupBy(*AWARD_KEY).agg(
        F.max(F.when(F.col("campo") == "", F.col("n"))).alias("registros"),
        F.array_sort(F.collect_list(F.when(F.col("difiere"), F.col("campo")))).alias("campos"),
    ).where("registros > 1")
