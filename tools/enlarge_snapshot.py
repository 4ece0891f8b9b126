"""Generate a larger, skewed copy of a snapshot to test how the queries scale.

    python tools/enlarge_snapshot.py <snapshot> <output dir> <copies>

Each copy gets its own IDs, codes, place names, vectors and coordinate offset. Hot keys are
preserved or injected: one series accounts for a third of the feed, one run for a third of the
responses, one series for a third of the links, and one point for a third of the locations.
"""

from __future__ import annotations

import sys
from pathlib import Path

import duckdb

ID_OFFSET_STEP = 10_000_000
# Number of columns in the geographic grid used to tile the copies.
COLUMNS = 8


def main(source: str, target: str, num_copies: int) -> None:
    Path(target).mkdir(exist_ok=True)
    con = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    con.execute(f"""
        CREATE VIEW copies AS FROM range({num_copies}) t(k);
        CREATE MACRO new_id(id, k) AS id + k * {ID_OFFSET_STEP};
        CREATE MACRO new_code(code, k) AS CASE
            WHEN k = 0 OR trim(code) = '' THEN code
            WHEN regexp_matches(code, '^(ATNHPIUS|MHI..)\\d')
                THEN regexp_replace(code, '^(ATNHPIUS|MHI..)', '\\1' || (100 + k))
            ELSE trim(code) || '_' || k END;
        CREATE MACRO new_name(name, k) AS if(k = 0, name, regexp_replace(
            name, '( County)?$',
            translate(md5(k::VARCHAR)[:6], '0123456789', 'ghiklmnopr') || '\\1'));
        CREATE MACRO moved(p, k) AS if(abs(p.lon) > 170, {{lon: p.lon, lat: p.lat - k * 1.25}},
            {{lon: p.lon + (k % {COLUMNS}) * 32, lat: p.lat - (k // {COLUMNS}) * 10}});
        CREATE MACRO hot(code) AS (SELECT min(series_id) FROM series_metadata
                                   WHERE source_series_id = code);
    """)
    replacements_by_table = {
        "series_metadata": """new_id(series_id, k) AS series_id,
            new_code(source_series_id, k) AS source_series_id,
            new_name(series_name, k) AS series_name,
            if(k % 3 = 1, {lon: -91.203125::DOUBLE, lat: 39.546875::DOUBLE}, moved(location, k))
                AS location,
            list_transform(description_embedding, lambda x, i: (x + sign(k) * (
                0.08 * (hash(k * 1000 + i, series_type) % 1001 / 1000 - 0.5)
                + 0.02 * (hash(new_id(series_id, k) * 1000 + i) % 1001 / 1000 - 0.5)))::FLOAT)
                AS description_embedding""",
        "economic_observations": "new_id(series_id, k) AS series_id",
        "observation_feed": """new_id(feed_id, k) AS feed_id,
            if(k % 3 = 1, hot('FXUSDCAD'), new_id(series_id, k)) AS series_id,
            quoted_at + to_microseconds(k) AS quoted_at""",
        "provider_responses": """new_id(response_id, k) AS response_id,
            if(k % 3 = 1, 1, new_id(run_id, k)) AS run_id,
            new_code(t.source_series_id, k) AS source_series_id,
            replace(body, '"' || t.source_series_id || '"',
                    '"' || new_code(t.source_series_id, k) || '"') AS body""",
        "ingestion_log": "new_id(log_id, k) AS log_id",
        "asset_catalog": """new_id(line_no, k) AS line_no, new_code(asset_id, k) AS asset_id,
            new_name(name, k) AS name""",
        "boundaries": """new_id(region_id, k) AS region_id,
            if(k = 0, geoid, (100 + k) || geoid) AS geoid,
            [[[moved(p, k) FOR p IN ring] FOR ring IN rings] FOR rings IN geom] AS geom,
            [moved(p, k) FOR p IN course] AS course""",
        "boundary_files": "k || '/' || file_path AS file_path",
        "indicator_links": f"""new_id(link_id, k) AS link_id,
            if(link_id % 3 = 1, hot('FEDFUNDS'), new_id(src_series_id, k)) AS src_series_id,
            new_id(dst_series_id, if(link_id % 10 = 0, (k + 1) % {num_copies}, k)) AS dst_series_id""",
    }
    for table in ("data_sources", "ontology_terms", "search_requests"):
        con.execute(f"COPY (FROM {table}) TO '{target}/{table}.parquet'")
    for table, replace_exprs in replacements_by_table.items():
        query = f"SELECT t.* REPLACE ({replace_exprs}) FROM {table} t, copies"
        row_group_size = (
            250_000 if table in ("economic_observations", "observation_feed") else 8192
        )
        con.execute(
            f"COPY ({query}) TO '{target}/{table}.parquet' (ROW_GROUP_SIZE {row_group_size})"
        )


if __name__ == "__main__":
    main(sys.argv[1], sys.argv[2], int(sys.argv[3]))
