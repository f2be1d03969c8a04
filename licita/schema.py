"""Column names of the procurement record and the groups the jobs treat alike.

The dataset delivers every field as text; these lists say which fields are dates, money and
counters, and which form the record proper (as opposed to load bookkeeping).
"""

# Load bookkeeping added by the archive: a unique load row id, the archive file and load time.
LOAD_FIELDS = ["registro_id", "archivo", "cargado_en"]

# The source fields of one record, in the order the archive stores them.
SOURCE_FIELDS = [
    "id_del_proceso",
    "id_adjudicacion",
    "fecha_de_publicacion_del",
    "fecha_de_ultima_publicaci",
    "fecha_adjudicacion",
    "codigo_entidad",
    "entidad",
    "ordenentidad",
    "codigo_pci",
    "nombre_de_la_unidad_de",
    "departamento_entidad",
    "ciudad_entidad",
    "nit_del_proveedor_adjudicado",
    "nombre_del_proveedor",
    "departamento_proveedor",
    "ciudad_proveedor",
    "codigo_principal_de_categoria",
    "modalidad_de_contratacion",
    "justificaci_n_modalidad_de",
    "tipo_de_contrato",
    "subtipo_de_contrato",
    "precio_base",
    "valor_total_adjudicacion",
    "numero_de_lotes",
    "proveedores_invitados",
    "respuestas_al_procedimiento",
    "visualizaciones_del",
    "estado_del_procedimiento",
    "id_estado_del_procedimiento",
    "descripci_n_del_procedimiento",
]

PROCESS_KEY = ["id_del_proceso"]
AWARD_KEY = ["id_del_proceso", "id_adjudicacion"]

PUBLISHED = "fecha_de_publicacion_del"
LAST_PUBLISHED = "fecha_de_ultima_publicaci"
AWARDED = "fecha_adjudicacion"
DATE_FIELDS = [PUBLISHED, LAST_PUBLISHED, AWARDED]

MONEY_FIELDS = ["precio_base", "valor_total_adjudicacion"]
COUNTER_FIELDS = [
    "numero_de_lotes",
    "proveedores_invitados",
    "respuestas_al_procedimiento",
    "visualizaciones_del",
]

# Fields that API pages may carry besides the source fields: a GeoJSON point.
GEO_FIELD = "geo"

# The fact table's columns, in order.
FACT_COLUMNS = [
    "id_del_proceso",
    "id_adjudicacion",
    "precio_base",
    "valor_total_adjudicacion",
    "numero_de_lotes",
    "proveedores_invitados",
    "respuestas_al_procedimiento",
    "visualizaciones_del",
    "entidad_id",
    "proveedor_id",
    "tiempo_id",
    "ubi_entidad_id",
    "ubi_proveedor_id",
    "categoria_id",
    "modalidad_id",
    "tipo_contrato_id",
    "estado_del_procedimiento",
    "id_estado_del_procedimiento",
]

# Default cutoff of the star: records published on or after this day.
STAR_CUTOFF = "2025-01-01"
