"""Inputs shared by the jobs: the archive since a cutoff and its latest versions."""

from pyspark.sql import DataFrame, SparkSession

from licita.operators.latest import latest_per_key, published_since, with_version
from licita.operators.star import with_publication_day
from licita.schema import AWARD_KEY, PROCESS_KEY, STAR_CUTOFF
from licita.sources.tables import read_table

ARCHIVE = "publicaciones"
FETCHED = "publicaciones_nuevas"
PAGES = "paginas_api"
METADATA = "metadatos_api"
TERRITORIES = "territorios"
SURVEY = "encuesta_hogares"


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE)


def recent_versions(df: DataFrame, cutoff: str = STAR_CUTOFF) -> DataFrame:
    """Records published on or after ``cutoff`` with their parsed ``publicado`` and ``version``."""
    return with_version(published_since(df, cutoff))


def latest_awards(df: DataFrame, cutoff: str = STAR_CUTOFF) -> DataFrame:
    """The star's input: newest version per (process, award) since the cutoff, with the
    publication day."""
    return with_publication_day(latest_per_key(recent_versions(df, cutoff), AWARD_KEY))


def latest_processes(df: DataFrame, cutoff: str = STAR_CUTOFF) -> DataFrame:
    """Newest version per process since the cutoff."""
    return latest_per_key(recent_versions(df, cutoff), PROCESS_KEY)
