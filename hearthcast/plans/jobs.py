"""Jobs over a folder of input tables; each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds one Parquet table per name: ``home_values`` (wide monthly
prices), ``campus_results`` and ``district_results`` (assessment rows),
``geo_points`` (coordinates), ``forecast_requests`` (request log) and
``value_revisions`` (value release feed).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import city_key
from hearthcast.operators import education, eligibility, features, mapping, nearby, panel, phases, reports, revisions, scoring
from hearthcast.operators import similar, suggestions
from hearthcast.plans import inputs, monthly
from hearthcast.plans.refresh import RECORD, write_prediction_records
from hearthcast.sources.assessments import folder_report, read_csv_directory
from hearthcast.sources.wide import month_columns_frame

ASSESSMENTS = ("campus_results", "district_results")

# ---------------------------------------------------------------- wide table


def month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month columns of the wide table: label, 1-based position, year and month."""
    return month_columns_frame(spark, inputs.wide(spark, data_dir))


def eligible_metro_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texas places in real metros with at least 60 observed months and three places per metro."""
    return inputs.eligible(spark, data_dir).select(
        "RegionID", "RegionName", "State", "Metro", "months_observed"
    )


def eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every place, the first eligibility rule that removes it, or 'eligible'."""
    return eligibility.eligibility_audit(inputs.wide(spark, data_dir))


def metro_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names and places per metro among places passing the row rules."""
    return eligibility.metro_city_counts(inputs.wide(spark, data_dir))


def approx_metro_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct place names per metro over the whole wide table."""
    return eligibility.approx_metro_city_counts(inputs.wide(spark, data_dir))


def duplicate_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place ids with several rows, and whether the copies agree."""
    return eligibility.duplicate_region_rows(inputs.wide(spark, data_dir))


# --------------------------------------------------------------------- panel


def city_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per eligible place and month, empty months kept."""
    return inputs.stored_city_panel(spark, data_dir)


def metro_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly home-value index per metro, unmoved by places that enter or leave the table."""
    return reports.metro_price_index(inputs.stored_city_panel(spark, data_dir))


def price_cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price cells of eligible places that are NaN, zero or negative."""
    return inputs.published(spark, data_dir, "price_quarantine", panel.price_cell_quarantine(inputs.eligible(spark, data_dir)))


def annual_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per city and year: the latest observed month of that year."""
    return inputs.annual(spark, data_dir)


def city_growth_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of steady growth in each city's price history."""
    return phases.growth_phases(inputs.annual(spark, data_dir))


def surrounding_growth(spark: SparkSession, data_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Each city's momentum beside that of the cities around it, to find places that lag behind a rising neighbourhood."""
    momentum = features.trailing_momentum(inputs.annual(spark, data_dir))
    return nearby.surrounding_growth(momentum, inputs.table(spark, data_dir, "geo_points"), radius_km)


def comparable_cities(spark: SparkSession, data_dir: str, years: int = 10, k: int = 5) -> DataFrame:
    """For every city the ``k`` whose prices moved most alike over the last ``years``, as alternatives for an investor."""
    last = inputs.calendar_years(spark, data_dir).agg(F.max("year")).first()[0]
    return similar.comparable_cities(similar.yearly_growths(inputs.annual(spark, data_dir), last, years), k)


def latest_known_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest school index known in each city and year, up to three years old."""
    rows = features.trailing_momentum(inputs.annual(spark, data_dir))
    return features.latest_known(rows, city_year_education_index(spark, data_dir))


def city_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price history per city as two parallel arrays."""
    return panel.history_series(inputs.annual(spark, data_dir))


def city_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised keys shared by more than one eligible place."""
    return panel.city_name_collisions(inputs.eligible(spark, data_dir))


# ------------------------------------------------------------------ features


def trailing_momentum_3y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-year trailing growth for every city and year."""
    return features.trailing_momentum(inputs.annual(spark, data_dir))


def forward_cagr_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised forward growth over 5 and 10 years where the future price exists."""
    return features.forward_labels(inputs.annual(spark, data_dir))


def snapshot_matrix_5y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level, momentum and forward 5-year growth per city and year."""
    return inputs.matrix(spark, data_dir, 5)


def snapshot_matrix_10y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level, momentum and forward 10-year growth per city and year."""
    return inputs.matrix(spark, data_dir, 10)


def snapshot_year_slice(spark: SparkSession, data_dir: str, year: int = 2015, city: str | None = None) -> DataFrame:
    """Matrix rows of one snapshot year (optionally one city), both horizons."""
    return features.snapshot_year_slice(inputs.stacked(spark, data_dir), year, city)


# ------------------------------------------------------------------- reports


def realized_growth_leaders(spark: SparkSession, data_dir: str, year: int = 2015, k: int = 50) -> DataFrame:
    """The 50 cities that grew fastest in the five years after 2015, with momentum going in."""
    return reports.realized_growth_leaders(inputs.matrix(spark, data_dir, 5), year, k)


def history_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year: priced cities and usable snapshot rows per horizon."""
    ms = inputs.matrices(spark, data_dir)
    return reports.history_coverage(
        inputs.annual(spark, data_dir), ms[5], ms[10], inputs.calendar_years(spark, data_dir)
    )


def growth_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate spread of realised 5-year growth per snapshot year."""
    return reports.growth_quantiles(inputs.matrix(spark, data_dir, 5))


def metro_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised five-year growth per metro and snapshot year."""
    metros = reports.city_metros(inputs.eligible(spark, data_dir))
    return reports.metro_growth_summary(inputs.matrix(spark, data_dir, 5), metros)


def growth_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities per map growth band for each snapshot year of realised growth."""
    return reports.growth_band_counts(inputs.matrix(spark, data_dir, 5))


# ----------------------------------------------------------------- education

ASSESSMENT_SOURCES = ("campus_results", "district_results")


def _assessment_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s: inputs.table(spark, data_dir, s) for s in ASSESSMENT_SOURCES}


def _assessment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return education.standardized_rows(_assessment_frames(spark, data_dir))


def assessment_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard name of every assessment header, per source table."""
    rows = education.header_table(_assessment_frames(spark, data_dir))
    return spark.createDataFrame(rows, "source string, header string, standard string")


def assessment_year_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment year of every source file, from its year column or its file name."""
    return education.year_resolution(_assessment_rows(spark, data_dir))


def assessment_rows_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campus and district rows as one typed table of city, year and numeric values."""
    return _assessment_rows(spark, data_dir).select(
        "source", "source_file", "grade", "city", "city_norm", "year", "enrollment", "pct_meets", "pct_masters"
    )


def assessment_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment rows the school index cannot use, with the reason."""
    return inputs.published(spark, data_dir, "education_quarantine", education.quarantine(_assessment_rows(spark, data_dir)), ASSESSMENTS)


def city_year_education_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment-weighted city-year school performance index."""
    return inputs.published(spark, data_dir, "education_index", education.education_index(_assessment_rows(spark, data_dir)), ASSESSMENTS)


def assessment_folder_report(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Rows and missing columns of every CSV file in each source's folder."""
    parts = [folder_report(spark, path).select(F.lit(source).alias("source"), "*") for source, path in folders.items()]
    return reduce(DataFrame.unionByName, parts)


def education_index_from_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The school index of CSV folders by source; a folder with an incomplete file is refused."""
    frames = {source: read_csv_directory(spark, path) for source, path in folders.items()}
    return education.education_index(education.standardized_rows(frames))


def education_index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-years whose school index changes once re-downloaded campus files replace the old ones."""
    frames = _assessment_frames(spark, data_dir)
    campus = education.replace_files(frames["campus_results"], inputs.table(spark, data_dir, "campus_redownloads"))
    new = education.education_index(education.standardized_rows({**frames, "campus_results": campus}))
    return education.index_changes(city_year_education_index(spark, data_dir), new)


def missing_assessment_years(spark: SparkSession, data_dir: str, first: int = 2012, last: int = 2025) -> DataFrame:
    """Requested assessment years without any school index row."""
    requested = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    return education.missing_years(city_year_education_index(spark, data_dir), requested)


def assessment_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment files whose rows repeat another file's rows."""
    return education.duplicate_files(_assessment_frames(spark, data_dir))


# ------------------------------------------------------------------ requests


def request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per forecast request id, with the number of copies delivered."""
    return inputs.requests(spark, data_dir).select(
        "request_id", "kind", "city", "cities", "year", "h", "top", "received_at", "copies"
    )


def predict_city_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to single-city requests with the imputed features used (closed-form scorer)."""
    return scoring.predict_city(inputs.requests(spark, data_dir), inputs.stand_in_scored(spark, data_dir))


def rank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top cities of one snapshot year for every ranking request (closed-form scorer)."""
    return scoring.rank(inputs.requests(spark, data_dir), inputs.stand_in_scored(spark, data_dir))


def predict_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction or error per listed name of every batch request (closed-form scorer)."""
    return scoring.predict_batch(inputs.requests(spark, data_dir), inputs.stand_in_scored(spark, data_dir))


def requested_city_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each city and year was asked for, with its forecast; missing forecasts show demand that isn't met."""
    return scoring.city_demand(inputs.requests(spark, data_dir), inputs.scored_by_city(spark, data_dir))


def request_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request that cannot be answered, with status code and message."""
    return scoring.validation_errors(inputs.requests(spark, data_dir), inputs.stacked(spark, data_dir))


def unknown_city_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar known city for every requested name that matches none."""
    known = inputs.stacked(spark, data_dir).select(F.col("city_norm").alias("city")).distinct()
    return suggestions.unknown_city_suggestions(inputs.table(spark, data_dir, "forecast_requests"), known)


def top_cities_every_year(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Top cities by predicted growth for every snapshot year and horizon (closed-form scorer)."""
    return scoring.top_every_year(inputs.stand_in_scored(spark, data_dir), k)


# ----------------------------------------------------------------------- map


def growth_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map band, gradient stop and marker radius of every ranked prediction."""
    return mapping.band_rows(rank_requests(spark, data_dir))


def heat_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat intensity of every ranked prediction relative to its ranking's largest."""
    return mapping.per_request_intensity(rank_requests(spark, data_dir))


def formatted_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking answers formatted as the report table shows them."""
    return mapping.report_rows(rank_requests(spark, data_dir))


def prediction_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking answers as JSON records with a nested feature map, stored as JSON lines."""
    found, stage = inputs.store(spark, data_dir, ("home_values", "forecast_requests")), "prediction_records"
    if not found.exists(stage):
        write_prediction_records(mapping.prediction_records(rank_requests(spark, data_dir)), found, stage)
    stored = found.read(stage, "json", f"request_id bigint, position int, record {RECORD}")
    return stored.select("request_id", "position", F.to_json("record", {"ignoreNullFields": "false"}).alias("record"))


def _layer(spark: SparkSession, data_dir: str, top: int, year: int | None) -> DataFrame:
    ranked = mapping.top_rows_for_layer(inputs.stand_in_scored(spark, data_dir), top, year)
    points = inputs.table(spark, data_dir, "geo_points")
    return mapping.map_layer(ranked, points, ["horizon_years", "year"])


def growth_map_layer(spark: SparkSession, data_dir: str, year: int = 2015, top: int = 200) -> DataFrame:
    """Default map layer: top predicted cities of one year per horizon, with coordinates and symbols."""
    return _layer(spark, data_dir, top, year).select(
        "horizon_years", "position", "city", "lat", "lon", "predicted_cagr", "intensity",
        "band", "band_color", "stop_color", "radius",
    )


def map_layer_all_years(spark: SparkSession, data_dir: str, top: int = 200) -> DataFrame:
    """Map layer of every snapshot year and horizon, stored by both."""
    layer = _layer(spark, data_dir, top, None).select(
        "horizon_years", "year", "position", "city", "lat", "lon", "predicted_cagr", "intensity", "band", "radius"
    )
    return inputs.published(spark, data_dir, f"map_layers_{top}", layer, ("home_values", "geo_points"), ["horizon_years", "year"])


def map_cells_by_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cities of the growth map summed up into map tiles, stored by horizon, year and zoom."""
    cells = mapping.map_cells(inputs.stand_in_scored(spark, data_dir), inputs.table(spark, data_dir, "geo_points"))
    return inputs.published(
        spark, data_dir, "map_cells", cells, ("home_values", "geo_points"), ["horizon_years", "year", "zoom"]
    )


def map_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded extent of the default map layer per horizon."""
    return mapping.bounds(growth_map_layer(spark, data_dir), ["horizon_years"])


def city_search_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map coordinates for each single-city request's raw name."""
    return mapping.search_coordinates(inputs.requests(spark, data_dir), inputs.table(spark, data_dir, "geo_points"))


def geo_key_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo key of every distinct raw place name, and whether it has coordinates."""
    names = inputs.table(spark, data_dir, "home_values").select(F.col("RegionName").alias("raw"))
    cities = inputs.table(spark, data_dir, "forecast_requests").select(F.col("city").alias("raw"))
    return mapping.key_matches(names.unionByName(cities), inputs.table(spark, data_dir, "geo_points"))


def normalizer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible places whose map key differs between matching key and raw name."""
    return mapping.normalizer_disagreement(
        inputs.eligible(spark, data_dir), inputs.table(spark, data_dir, "geo_points")
    )


def unmapped_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix cities whose geo key has no coordinates."""
    return mapping.unmapped_cities(inputs.stacked(spark, data_dir), inputs.table(spark, data_dir, "geo_points"))


def normalize_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching key of every distinct raw city text in prices, assessments and requests."""
    req = inputs.table(spark, data_dir, "forecast_requests")
    raws = (
        inputs.table(spark, data_dir, "home_values").select(F.col("RegionName").alias("raw"))
        .unionByName(inputs.table(spark, data_dir, "campus_results").select(F.col("city").alias("raw")))
        .unionByName(inputs.table(spark, data_dir, "district_results").select(F.col("city").alias("raw")))
        .unionByName(req.select(F.col("city").alias("raw")))
        .unionByName(req.select(F.explode("cities").alias("raw")))
    )
    return raws.distinct().select("raw", city_key("raw").alias("key"))


# ----------------------------------------------------------------- revisions


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "value_revisions")


def value_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored city-month panel after merging the latest published revision of each month into it."""
    tables = monthly.stored_panel(spark, data_dir)
    tables.merge(_feed(spark, data_dir))
    return tables.panel.read()


def values_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-06-01 00:00:00") -> DataFrame:
    """Monthly values as they were known at a past instant."""
    return revisions.values_as_of(_feed(spark, data_dir), as_of)


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of each monthly value between its first and final release."""
    return revisions.revision_sizes(_feed(spark, data_dir))


def late_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness of value releases per month label."""
    return revisions.late_revision_audit(_feed(spark, data_dir))


def revision_lateness_by_release_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of release delays per week of release."""
    return revisions.lateness_by_release_week(_feed(spark, data_dir))


def matrix_refresh_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot matrix rows that change when the revisions are merged into the stored panel and matrices."""
    tables = monthly.stored_panel(spark, data_dir)
    tables.merge(_feed(spark, data_dir))
    tables.follow()
    new = features.stacked_matrices({h: m.read() for h, m in tables.matrices.items()})
    return revisions.matrix_changes(inputs.stacked(spark, data_dir), new)
