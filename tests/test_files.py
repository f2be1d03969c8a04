"""Folders of archive files that differ, and the star over them, on small made-up files."""

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from licita.plans import recovery, recovery_sql
from licita.plans.star import star_from_folder
from licita.schema import SOURCE_FIELDS
from tests.compare import assert_same_rows


def write(folder, name, table):
    pq.write_table(pa.table(table), os.path.join(folder, name))


def test_star_leaves_out_what_the_files_lack(spark, scratch):
    def rows(ids, **more):
        base = {c: [None] * len(ids) for c in SOURCE_FIELDS if c != "nit_del_proveedor_adjudicado"}
        base |= {"id_del_proceso": [f"P{i}" for i in ids], "id_adjudicacion": ["A"] * len(ids)}
        base |= {"fecha_de_publicacion_del": ["2025-05-01"] * len(ids), "registro_id": ids}
        return {k: pa.array(v, pa.int64() if k == "registro_id" else pa.string()) for k, v in (base | more).items()}

    write(scratch, "one.parquet", rows([1, 2], codigo_pci=["x", "y"]))
    late = rows([3])
    late.pop("codigo_pci")
    write(scratch, "two.parquet", late)
    star = star_from_folder(spark, scratch)
    assert "D_proveedor" not in star and "proveedor_id" not in star["fact"].columns
    codes = star["fact"].join(star["D_entidad"], "entidad_id").select("id_del_proceso", "codigo_pci")
    assert sorted(map(tuple, codes.collect())) == [("P1", "x"), ("P2", "y"), ("P3", None)]


def test_recovery_matches_sql_and_keeps_no_record_of_a_cut_body(spark, sf_dir, scratch):
    status = recovery.damaged_download_recovery(spark, sf_dir, scratch).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW respuestas_descarga AS SELECT * FROM '{sf_dir}/respuestas_descarga.parquet'")
    assert_same_rows(status, con.execute(recovery_sql.REQUEST_STATUS_SQL).fetchdf())
    archive = spark.read.parquet(os.path.join(scratch, "archivo"))
    assert archive.count() == status.registros.sum() > 0
    quarantine = spark.read.parquet(os.path.join(scratch, "cuarentena"))
    assert quarantine.count() == status.danadas.sum() > 0
    again = spark.read.parquet(os.path.join(scratch, "reenviar"))
    assert again.count() == (status.estado != "leida").sum() > 0
    recovery.damaged_download_recovery(spark, sf_dir, scratch)
    assert spark.read.parquet(os.path.join(scratch, "archivo")).count() == status.registros.sum()
