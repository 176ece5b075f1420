"""Reference SQL (DuckDB dialect) stating what each query returns.

Each statement reads the raw tables as views under their own names and is
written for clarity, not speed: coverage, for instance, tests every cell
centre against every polygon edge. The test suite runs these in DuckDB and
compares the results with the Spark queries. Shared parts are defined once
as common table expressions and composed into whole statements below.
"""

from __future__ import annotations

# A plain decimal number (no NaN, Infinity, hex or type suffix).
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _decimal(x: str, typ: str) -> str:
    t = _trimmed(x)
    return f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) THEN TRY_CAST({t} AS {typ}) END"


def _isnan(x: str) -> str:
    # DuckDB's isnan misses NaN values read from these Parquet files, so NaN
    # is recognised by its text form.
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan%')"


def _signed(x: str) -> str:
    return f"(({x}) + 180.0 - 360.0 * floor((({x}) + 180.0) / 360.0) - 180.0)"


CATALOG_CTE = f"""
vars AS (SELECT DISTINCT ON (path, var_index) * FROM nc_variables),
catalog AS (
  SELECT path, var_index, name, dtype, dims, shape,
         (list_filter(attrs, lambda a: a.name = 'units'))[1].value AS units,
         CASE WHEN abs({_decimal("fv", "DOUBLE")}) < 3.4028235677973366e38
              THEN CAST({_decimal("fv", "DOUBLE")} AS FLOAT) END AS fill_value,
         len(dims) = 3 AS is_data
  FROM (SELECT *, (list_filter(attrs, lambda a: a.name = '_FillValue'))[1].value AS fv FROM vars)
),
headers AS (
  SELECT DISTINCT ON (path, name) path, name AS variable,
         shape[1] AS nt_decl, shape[2] AS ny_decl, shape[3] AS nx_decl, fill_value
  FROM catalog ORDER BY path, name, var_index
),
selection AS (
  SELECT path, min(var_index) AS var_index, arg_min(name, var_index) AS variable
  FROM nc_variables WHERE name IN ('tasmin', 'tasmax', 'pr') GROUP BY path
)"""

GRIDS_CTE = f"""
ax AS (SELECT DISTINCT ON (path, axis, idx) path, axis, idx, coord FROM nc_axes),
per_axis AS (
  SELECT path, axis, count(*) AS n,
         max(coord) FILTER (WHERE idx = 0) AS c0,
         max(coord) FILTER (WHERE idx = 1) - max(coord) FILTER (WHERE idx = 0) AS d1
  FROM ax GROUP BY path, axis
),
diffs AS (
  SELECT path, axis, coord - lag(coord) OVER (PARTITION BY path, axis ORDER BY idx) AS diff FROM ax
),
axis_reg AS (
  SELECT p.path, p.axis, p.n, p.c0,
         coalesce(p.d1, CASE WHEN p.path LIKE '%/sixteenth/%' THEN 0.0625 ELSE 0.25 END) AS d,
         coalesce(bool_and(abs(d.diff - p.d1) <= 1e-6), true) AS regular
  FROM per_axis p LEFT JOIN diffs d ON d.path = p.path AND d.axis = p.axis
  GROUP BY p.path, p.axis, p.n, p.c0, p.d1
),
grids AS (
  SELECT la.path, la.c0 AS lat0, la.d AS dlat, CAST(la.n AS INT) AS ny,
         {_signed("lo.c0")} AS lon0, lo.d AS dlon, CAST(lo.n AS INT) AS nx,
         CAST(coalesce(ti.n, 0) AS INT) AS nt, la.regular AND lo.regular AS regular
  FROM axis_reg la JOIN axis_reg lo ON lo.path = la.path AND lo.axis = 'lon'
  LEFT JOIN axis_reg ti ON ti.path = la.path AND ti.axis = 'time'
  WHERE la.axis = 'lat'
)"""

CURATED_CTE = f"""
checked AS (
  SELECT c.*, h.nt_decl, h.ny_decl, h.nx_decl, h.fill_value, h.path IS NOT NULL AS has_header
  FROM grid_cells c LEFT JOIN headers h ON h.path = c.path AND h.variable = c.variable
),
latest AS (
  SELECT DISTINCT ON (path, variable, t, y, x) path, variable, t, y, x, value, fill_value, loaded_at
  FROM checked
  WHERE has_header AND t >= 0 AND y >= 0 AND x >= 0 AND t < nt_decl AND y < ny_decl AND x < nx_decl
  ORDER BY path, variable, t, y, x, loaded_at DESC
),
curated AS (
  SELECT l.path, l.variable, l.t, l.y, l.x, la.coord AS lat, {_signed("lo.coord")} AS lon,
         CASE WHEN {_isnan("l.value")} OR l.value = l.fill_value THEN NULL ELSE l.value END AS value,
         l.loaded_at
  FROM latest l
  LEFT JOIN ax la ON la.path = l.path AND la.axis = 'lat' AND la.idx = l.y
  LEFT JOIN ax lo ON lo.path = l.path AND lo.axis = 'lon' AND lo.idx = l.x
),
selected AS (
  SELECT c.* FROM curated c JOIN selection s ON s.path = c.path AND s.variable = c.variable
)"""

ZONES_CTE = """
zf AS (
  SELECT path AS zone_path,
         regexp_replace(regexp_replace(body, '^' || chr(65279), ''), '^\\s+|\\s+$', '', 'g') AS b
  FROM zone_files
),
zparsed AS (
  SELECT zone_path, b, json_valid(b) AS ok,
         CASE WHEN json_valid(b) THEN json_type(b, '$.features') END AS ftype
  FROM zf
),
zfeat AS (
  SELECT zone_path, CAST(i AS INT) AS ordinal, json_extract(b, '$.features[' || i || ']') AS f
  FROM (SELECT zone_path, b, unnest(range(CAST(json_array_length(b, '$.features') AS BIGINT))) AS i
        FROM zparsed WHERE ok AND ftype = 'ARRAY')
),
zones AS (
  SELECT zone_path, ordinal,
         json_extract_string(f, '$.id') AS feature_id,
         json_extract_string(f, '$.properties.code') AS code,
         json_extract_string(f, '$.properties.name') AS name,
         json_extract_string(f, '$.properties.kind') AS kind,
         list_transform(CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][]),
                        lambda r: list_transform(r, lambda p: p[1:2])) AS rings
  FROM zfeat WHERE json_extract_string(f, '$.geometry.type') = 'Polygon'
),
first_zones AS (
  SELECT DISTINCT ON (zone_path) zone_path, ordinal, feature_id, code, name
  FROM zones ORDER BY zone_path, ordinal
)"""

COVERAGE_CTE = f"""
edges AS (
  SELECT zone_path, ordinal, r[i][1] AS x1, r[i][2] AS y1,
         r[CASE WHEN i = len(r) THEN 1 ELSE i + 1 END][1] AS x2,
         r[CASE WHEN i = len(r) THEN 1 ELSE i + 1 END][2] AS y2
  FROM (SELECT zone_path, ordinal, r, unnest(range(1, len(r) + 1)) AS i
        FROM (SELECT zone_path, ordinal, unnest(rings) AS r FROM zones))
),
centres AS (
  SELECT g.path, la.idx AS y, lo.idx AS x, la.coord AS lat, {_signed("lo.coord")} AS lon,
         abs(g.dlon) AS sx, abs(g.dlat) / 2 AS sy
  FROM grids g JOIN ax la ON la.path = g.path AND la.axis = 'lat'
  JOIN ax lo ON lo.path = g.path AND lo.axis = 'lon'
  WHERE g.regular
)"""


def _coverage(shift: bool) -> str:
    px = "c.lon + c.sx" if shift else "c.lon"
    py = "c.lat + c.sy" if shift else "c.lat"
    return f"""
  SELECT e.zone_path, e.ordinal, c.path, c.y, c.x
  FROM centres c, edges e
  WHERE (e.y1 > {py}) <> (e.y2 > {py})
    AND e.x1 + ({py} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) <= {px}
  GROUP BY e.zone_path, e.ordinal, c.path, c.y, c.x
  HAVING count(*) % 2 = 1"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


GRID_CATALOG_SQL = _with(CATALOG_CTE) + "\nSELECT * FROM catalog"

SELECT_VARIABLE_SQL = _with(CATALOG_CTE) + "\nSELECT path, var_index, variable FROM selection"

FILL_VALUES_SQL = _with(CATALOG_CTE) + """
SELECT v.path, v.var_index, v.name,
       CAST(list_position(list_transform(v.attrs, lambda a: a.name), '_FillValue') - 1 AS INT) AS fill_position,
       c.fill_value,
       v.attrs[5].name AS attr4_name
FROM vars v JOIN catalog c ON c.path = v.path AND c.var_index = v.var_index
WHERE len(v.dims) = 3"""

GRID_AXES_SQL = _with(GRIDS_CTE) + "\nSELECT * FROM grids"

WRAP_LONGITUDE_SQL = _with(GRIDS_CTE) + f"""
SELECT a.path, a.idx, a.coord AS stored, {_signed("a.coord")} AS signed,
       w.west + ({_signed("a.coord")} - w.west) - 360.0 * floor(({_signed("a.coord")} - w.west) / 360.0) AS back
FROM ax a JOIN (
  SELECT g.path, f.coord - abs(g.dlon) / 2 AS west
  FROM grids g JOIN ax f ON f.path = g.path AND f.axis = 'lon' AND f.idx = 0
) w ON w.path = a.path
WHERE a.axis = 'lon'"""

QUARANTINE_CELLS_SQL = _with(CATALOG_CTE) + """,
checked AS (
  SELECT c.*, h.path IS NOT NULL AS has_header, h.nt_decl, h.ny_decl, h.nx_decl
  FROM grid_cells c LEFT JOIN headers h ON h.path = c.path AND h.variable = c.variable
)
SELECT DISTINCT ON (path, variable, t, y, x, loaded_at)
       path, variable, t, y, x, loaded_at, value,
       CASE WHEN NOT has_header THEN 'no_header' ELSE 'outside_shape' END AS reason
FROM checked
WHERE NOT has_header
   OR NOT coalesce(t >= 0 AND y >= 0 AND x >= 0 AND t < nt_decl AND y < ny_decl AND x < nx_decl, false)"""

FILL_TO_NULL_SQL = _with(CATALOG_CTE) + f"""
SELECT DISTINCT ON (c.path, c.variable, c.t, c.y, c.x) c.path, c.variable, c.t, c.y, c.x,
       CASE WHEN {_isnan("c.value")} OR c.value = h.fill_value THEN NULL ELSE c.value END AS value
FROM grid_cells c LEFT JOIN headers h ON h.path = c.path AND h.variable = c.variable
ORDER BY c.path, c.variable, c.t, c.y, c.x, c.loaded_at DESC"""

INGEST_CELLS_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE) + "\nSELECT * FROM curated"

LATE_CORRECTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT path, variable, t, y, x, loaded_at, value FROM grid_cells),
agg AS (
  SELECT path, variable, t, y, x, count(*) AS n_deliveries,
         arg_min(value, loaded_at) AS first_value, arg_max(value, loaded_at) AS final_value
  FROM d GROUP BY path, variable, t, y, x
)
SELECT *, NOT (({_isnan("first_value")} AND {_isnan("final_value")})
               OR (NOT {_isnan("first_value")} AND NOT {_isnan("final_value")} AND first_value = final_value)) AS changed
FROM agg WHERE n_deliveries >= 2"""

MISSING_CELLS_REPORT_SQL = _with(CATALOG_CTE) + f""",
latest AS (
  SELECT DISTINCT ON (path, variable, t, y, x) path, variable, t, y, x, value
  FROM grid_cells ORDER BY path, variable, t, y, x, loaded_at DESC
)
SELECT l.path, l.variable, l.t, count(*) AS n_cells,
       count(*) FILTER (WHERE NOT {_isnan("l.value")} AND l.value = h.fill_value) AS n_fill,
       count(*) FILTER (WHERE {_isnan("l.value")}) AS n_nan,
       count(*) FILTER (WHERE NOT {_isnan("l.value")} AND (h.fill_value IS NULL OR l.value <> h.fill_value)) AS n_valid
FROM latest l LEFT JOIN headers h ON h.path = l.path AND h.variable = l.variable
GROUP BY l.path, l.variable, l.t"""

FILE_COMPLETENESS_SQL = _with(CATALOG_CTE) + """,
data AS (SELECT path, name AS variable, shape[1] AS nt, shape[2] AS ny, shape[3] AS nx FROM vars WHERE len(dims) = 3),
per_day AS (
  SELECT path, variable, t, count(DISTINCT (y, x)) AS n_cells FROM grid_cells GROUP BY path, variable, t
)
SELECT d.path, d.variable, d.nt AS days_expected,
       (SELECT count(*) FROM per_day p WHERE p.path = d.path AND p.variable = d.variable) AS days_present,
       (SELECT count(*) FROM per_day p WHERE p.path = d.path AND p.variable = d.variable
          AND p.n_cells < d.ny * d.nx) AS days_incomplete,
       (SELECT CAST(min(k) AS INT) FROM range(d.nt) r(k)
          WHERE NOT EXISTS (SELECT 1 FROM per_day p WHERE p.path = d.path AND p.variable = d.variable
                            AND p.t = r.k)) AS first_missing_day
FROM data d"""

COUNT_TILES_SQL = """
SELECT path, variable, count(DISTINCT t) AS n_steps FROM grid_cells GROUP BY path, variable
UNION ALL
SELECT path, 'tasmax' AS variable, count(DISTINCT t) AS n_steps FROM grid_tiles GROUP BY path"""

TILES_CTE = _with(CATALOG_CTE) + """,
latest_tiles AS (
  SELECT DISTINCT ON (path, t) * FROM grid_tiles ORDER BY path, t, loaded_at DESC
),
tiles_fill AS (
  SELECT l.*, c.fill_value,
         CASE WHEN l.pixels IS NULL THEN 'unreadable'
              WHEN len(l.pixels) <> l.n_rows * l.n_cols THEN 'truncated' ELSE 'ok' END AS status
  FROM latest_tiles l LEFT JOIN catalog c ON c.path = l.path AND c.var_index = l.var_index
)"""

DESCRIBE_TILES_SQL = TILES_CTE + f"""
SELECT path, t, n_rows, n_cols, CAST(len(pixels) AS INT) AS n_pixels,
       CAST(len(list_filter(pixels, lambda p: NOT {_isnan("p")} AND (fill_value IS NULL OR p <> fill_value))) AS BIGINT) AS n_valid,
       status
FROM tiles_fill"""

TILES_TO_CELLS_SQL = TILES_CTE + f""",
ok AS (SELECT * FROM tiles_fill WHERE status = 'ok')
SELECT path, t, CAST(k // n_cols AS INT) AS y, CAST(k % n_cols AS INT) AS x,
       CASE WHEN {_isnan("p")} OR p = fill_value THEN NULL ELSE p END AS value
FROM (SELECT path, t, n_cols, fill_value, unnest(pixels) AS p, unnest(range(len(pixels))) AS k FROM ok)"""

SCAN_TIME_RANGE_SQL = TILES_TO_CELLS_SQL.replace(
    "ok AS (SELECT * FROM tiles_fill WHERE status = 'ok')",
    "ok AS (SELECT * FROM tiles_fill WHERE status = 'ok' AND t < 7)",
)

TILE_DUMP_SQL = TILES_CTE + f""",
req AS (
  SELECT DISTINCT ON (request_id) request_id, nc_path, coalesce(n_tiles, 7) AS n
  FROM run_requests WHERE program = 'dump'
),
fill1 AS (SELECT path, fill_value FROM catalog WHERE var_index = 1),
good AS (
  SELECT l.path, l.t, l.n_rows, l.n_cols,
         list_filter(l.pixels, lambda p: NOT {_isnan("p")} AND (f.fill_value IS NULL OR p <> f.fill_value)) AS ok
  FROM latest_tiles l LEFT JOIN fill1 f ON f.path = l.path
  WHERE l.pixels IS NOT NULL AND len(l.pixels) = l.n_rows * l.n_cols
)
SELECT r.request_id, g.t, g.n_rows, g.n_cols, CAST(len(g.ok) AS BIGINT) AS n_valid,
       list_min(g.ok) AS min_value, list_max(g.ok) AS max_value
FROM req r JOIN good g ON g.path = r.nc_path AND g.t < r.n"""

POINTS_CTE = f"""
req AS (SELECT DISTINCT ON (request_id) * FROM run_requests),
split AS (
  SELECT request_id, program, nc_path, zones_path,
         string_split(trim(lat_lon), ',') AS parts
  FROM req
),
parsed AS (
  SELECT request_id, program, nc_path, zones_path,
         CASE WHEN len(parts) = 2 THEN {_decimal("parts[1]", "DOUBLE")} END AS la,
         CASE WHEN len(parts) = 2 THEN {_decimal("parts[2]", "DOUBLE")} END AS lo
  FROM split
),
points AS (
  SELECT request_id, program, nc_path, zones_path,
         coalesce(la BETWEEN -90 AND 90 AND lo BETWEEN -1.7976931348623157e308 AND 1.7976931348623157e308, false) AS valid,
         la, lo
  FROM parsed
)"""

PARSE_POINTS_SQL = _with(POINTS_CTE) + f"""
SELECT request_id, CASE WHEN valid THEN la END AS lat,
       CASE WHEN valid THEN {_signed("lo")} END AS lon, valid
FROM points"""

NEAREST_CTE = f"""
near_idx AS (
  SELECT p.request_id, g.path, g.ny, g.nx,
         CAST(CASE WHEN g.dlat > 0 THEN floor((p.la - g.lat0) / g.dlat + 0.5)
                   ELSE ceil((p.la - g.lat0) / g.dlat - 0.5) END AS BIGINT) AS y,
         CAST(CASE WHEN g.dlon > 0
                   THEN floor(((g.lon0 - abs(g.dlon) / 2) + ({_signed("p.lo")} - (g.lon0 - abs(g.dlon) / 2))
                              - 360.0 * floor(({_signed("p.lo")} - (g.lon0 - abs(g.dlon) / 2)) / 360.0) - g.lon0) / g.dlon + 0.5)
                   ELSE ceil(((g.lon0 - abs(g.dlon) / 2) + ({_signed("p.lo")} - (g.lon0 - abs(g.dlon) / 2))
                              - 360.0 * floor(({_signed("p.lo")} - (g.lon0 - abs(g.dlon) / 2)) / 360.0) - g.lon0) / g.dlon - 0.5)
              END AS BIGINT) AS x
  FROM points p JOIN grids g ON g.path = p.nc_path
  WHERE p.valid AND p.program = 'report' AND g.regular
),
nearest AS (
  SELECT n.request_id, n.path, CAST(n.y AS INT) AS y, CAST(n.x AS INT) AS x,
         la.coord AS lat, {_signed("lo.coord")} AS lon
  FROM near_idx n
  JOIN ax la ON la.path = n.path AND la.axis = 'lat' AND la.idx = n.y
  JOIN ax lo ON lo.path = n.path AND lo.axis = 'lon' AND lo.idx = n.x
  WHERE n.y >= 0 AND n.y < n.ny AND n.x >= 0 AND n.x < n.nx
)"""

NEAREST_CELL_SQL = _with(GRIDS_CTE, POINTS_CTE, NEAREST_CTE) + "\nSELECT * FROM nearest"

SAMPLE_POINTS_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE, POINTS_CTE, NEAREST_CTE) + """
SELECT n.request_id, s.t, s.value
FROM nearest n JOIN selected s ON s.path = n.path AND s.y = n.y AND s.x = n.x"""

SCAN_TIMESTEP_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE) + """
SELECT path, variable, y, x, lat, lon, value FROM selected WHERE t = 0"""

FIRST_TILE_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE) + """
SELECT s.path, s.t, s.y, s.x, s.value
FROM selected s JOIN (SELECT path, min(t) AS t FROM selected GROUP BY path) f
  ON f.path = s.path AND f.t = s.t"""

NORTH_UP_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE) + """
SELECT s.path, s.t,
       CAST(CASE WHEN g.dlat > 0 THEN g.ny - 1 - s.y ELSE s.y END AS INT) AS row,
       CAST(CASE WHEN g.dlon > 0 THEN s.x ELSE g.nx - 1 - s.x END AS INT) AS col,
       s.value
FROM selected s JOIN grids g ON g.path = s.path WHERE g.regular"""

READ_ZONES_SQL = _with(ZONES_CTE) + """
SELECT zone_path, ordinal, feature_id, code, name, kind,
       CAST(len(rings) AS INT) AS n_rings, CAST(len(rings[1]) AS INT) AS n_vertices, rings
FROM zones"""

FIRST_ZONE_SQL = _with(ZONES_CTE) + "\nSELECT * FROM first_zones"

ZONE_ENVELOPE_SQL = _with(ZONES_CTE) + """
SELECT zone_path, ordinal,
       list_min(list_transform(rings[1], lambda p: p[1])) AS xmin,
       list_min(list_transform(rings[1], lambda p: p[2])) AS ymin,
       list_max(list_transform(rings[1], lambda p: p[1])) AS xmax,
       list_max(list_transform(rings[1], lambda p: p[2])) AS ymax
FROM zones"""

WINDOWS_CTE = """
env AS (
  SELECT zone_path, ordinal,
         list_min(list_transform(rings[1], lambda p: p[1])) AS xmin,
         list_min(list_transform(rings[1], lambda p: p[2])) AS ymin,
         list_max(list_transform(rings[1], lambda p: p[1])) AS xmax,
         list_max(list_transform(rings[1], lambda p: p[2])) AS ymax
  FROM zones
),
placed AS (
  SELECT e.zone_path, e.ordinal, g.path, g.lat0, g.dlat, g.ny, g.lon0, g.dlon, g.nx,
         e.ymin, e.ymax, e.xmin + 360.0 * k AS bx0, e.xmax + 360.0 * k AS bx1
  FROM env e, grids g, range(-4, 5) r(k)
  WHERE g.regular
    AND e.xmin + 360.0 * k >= g.lon0 - abs(g.dlon) / 2 - 360.0
    AND e.xmin + 360.0 * k < g.lon0 - abs(g.dlon) / 2 + 360.0
),
snapped AS (
  SELECT *,
         floor(least((ymin - lat0) / dlat, (ymax - lat0) / dlat)) AS ys,
         ceil(greatest((ymin - lat0) / dlat, (ymax - lat0) / dlat)) AS ye,
         floor(least((bx0 - lon0) / dlon, (bx1 - lon0) / dlon)) AS xs,
         ceil(greatest((bx0 - lon0) / dlon, (bx1 - lon0) / dlon)) AS xe
  FROM placed
),
windows AS (
  SELECT zone_path, ordinal, path,
         CAST(least(greatest(xs, 0), nx - 1) AS INT) AS x_start,
         CAST(least(greatest(xe, 0), nx - 1) AS INT) AS x_stop,
         CAST(least(greatest(ys, 0), ny - 1) AS INT) AS y_start,
         CAST(least(greatest(ye, 0), ny - 1) AS INT) AS y_stop
  FROM snapped
  WHERE ye >= 0 AND ys <= ny - 1 AND xe >= 0 AND xs <= nx - 1
)"""

ENVELOPE_TO_WINDOW_SQL = _with(GRIDS_CTE, ZONES_CTE, WINDOWS_CTE) + """
SELECT zone_path, ordinal, path, x_start, x_stop, y_start, y_stop,
       x_stop - x_start + 1 AS n_cols, y_stop - y_start + 1 AS n_rows
FROM windows"""

WINDOW_EXTENT_SQL = _with(GRIDS_CTE, ZONES_CTE, WINDOWS_CTE) + """,
ext AS (
  SELECT w.zone_path, w.ordinal, w.path, w.x_start,
         least(g.lon0 + w.x_start * g.dlon, g.lon0 + w.x_stop * g.dlon) - abs(g.dlon) / 2 AS west,
         least(g.lat0 + w.y_start * g.dlat, g.lat0 + w.y_stop * g.dlat) - abs(g.dlat) / 2 AS south,
         greatest(g.lon0 + w.x_start * g.dlon, g.lon0 + w.x_stop * g.dlon) + abs(g.dlon) / 2 AS east,
         greatest(g.lat0 + w.y_start * g.dlat, g.lat0 + w.y_stop * g.dlat) + abs(g.dlat) / 2 AS north,
         abs(g.dlon) AS sx, abs(g.dlat) / 2 AS sy
  FROM windows w JOIN grids g ON g.path = w.path
)
SELECT zone_path, ordinal, path, x_start, 'center' AS registration, west, south, east, north FROM ext
UNION ALL
SELECT zone_path, ordinal, path, x_start, 'shifted', west + sx, south + sy, east + sx, north + sy FROM ext"""

ZONE_COVERAGE_SQL = _with(GRIDS_CTE, ZONES_CTE, COVERAGE_CTE) + _coverage(False)

ZONE_COVERAGE_SHIFTED_SQL = _with(GRIDS_CTE, ZONES_CTE, COVERAGE_CTE) + _coverage(True)

ZONE_CELL_COUNTS_SQL = _with(GRIDS_CTE, ZONES_CTE, COVERAGE_CTE) + f""",
cc AS ({_coverage(False)}),
cs AS ({_coverage(True)}),
both_ AS (
  SELECT coalesce(cc.zone_path, cs.zone_path) AS zone_path, coalesce(cc.ordinal, cs.ordinal) AS ordinal,
         coalesce(cc.path, cs.path) AS path, cc.y IS NOT NULL AS in_c, cs.y IS NOT NULL AS in_s
  FROM cc FULL JOIN cs ON cc.zone_path = cs.zone_path AND cc.ordinal = cs.ordinal
       AND cc.path = cs.path AND cc.y = cs.y AND cc.x = cs.x
)
SELECT zone_path, ordinal, path, count(*) FILTER (WHERE in_c) AS n_center,
       count(*) FILTER (WHERE in_s) AS n_shifted, count(*) FILTER (WHERE in_c AND in_s) AS n_both
FROM both_ GROUP BY zone_path, ordinal, path"""


def _zonal_stats(shift: bool) -> str:
    return _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE, ZONES_CTE, COVERAGE_CTE) + f""",
cov AS ({_coverage(shift)}),
ncov AS (SELECT zone_path, ordinal, path, count(*) AS n_covered FROM cov GROUP BY ALL),
days AS (SELECT DISTINCT path, variable, t FROM selected),
stats AS (
  SELECT c.zone_path, c.ordinal, c.path, s.t, count(s.value) AS n_valid,
         CAST(min(s.value) AS DOUBLE) AS zone_min, avg(CAST(s.value AS DOUBLE)) AS zone_mean,
         CAST(max(s.value) AS DOUBLE) AS zone_max
  FROM cov c JOIN selected s ON s.path = c.path AND s.y = c.y AND s.x = c.x
  GROUP BY c.zone_path, c.ordinal, c.path, s.t
)
SELECT n.zone_path, n.ordinal, n.path, d.variable, d.t, n.n_covered,
       coalesce(st.n_valid, 0) AS n_valid, st.zone_min, st.zone_mean, st.zone_max
FROM ncov n JOIN days d ON d.path = n.path
LEFT JOIN stats st ON st.zone_path = n.zone_path AND st.ordinal = n.ordinal AND st.path = n.path AND st.t = d.t"""


ZONAL_DAILY_STATS_SQL = _zonal_stats(False)
ZONAL_DAILY_STATS_SHIFTED_SQL = _zonal_stats(True)
ZONAL_MIN_SQL = f"SELECT zone_path, ordinal, path, t, zone_min FROM ({ZONAL_DAILY_STATS_SQL})"
ZONAL_MEAN_SQL = f"SELECT zone_path, ordinal, path, t, zone_mean FROM ({ZONAL_DAILY_STATS_SQL})"
ZONAL_MAX_SQL = f"SELECT zone_path, ordinal, path, t, zone_max FROM ({ZONAL_DAILY_STATS_SQL})"

CLIP_TO_ENVELOPE_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE, ZONES_CTE, WINDOWS_CTE) + """
SELECT DISTINCT w.zone_path, w.ordinal, w.path, s.t, s.y, s.x, s.value
FROM windows w JOIN selected s ON s.path = w.path
 AND s.x BETWEEN w.x_start AND w.x_stop AND s.y BETWEEN w.y_start AND w.y_stop"""

MASK_BY_ZONE_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE, ZONES_CTE, WINDOWS_CTE, COVERAGE_CTE) + f""",
cov AS ({_coverage(False)}),
clip AS (
  SELECT DISTINCT w.zone_path, w.ordinal, w.path, s.t, s.y, s.x, s.value
  FROM windows w JOIN selected s ON s.path = w.path
   AND s.x BETWEEN w.x_start AND w.x_stop AND s.y BETWEEN w.y_start AND w.y_stop
)
SELECT k.zone_path, k.ordinal, k.path, k.t, k.y, k.x, c.y IS NOT NULL AS inside,
       CASE WHEN c.y IS NOT NULL THEN k.value END AS value
FROM clip k LEFT JOIN cov c ON c.zone_path = k.zone_path AND c.ordinal = k.ordinal
 AND c.path = k.path AND c.y = k.y AND c.x = k.x"""

DAY0_CTE = """
day0 AS (SELECT path, value FROM selected WHERE t = 0 AND value IS NOT NULL)"""

VALUE_HISTOGRAM_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE, DAY0_CTE) + """,
rng AS (SELECT path, CAST(min(value) AS DOUBLE) AS lo, CAST(max(value) AS DOUBLE) AS hi FROM day0 GROUP BY path),
binned AS (
  SELECT d.path, r.lo, r.hi - r.lo AS width,
         CAST(CASE WHEN r.hi = r.lo THEN 1
                   ELSE least(80, 1 + floor(80 * (CAST(d.value AS DOUBLE) - r.lo) / (r.hi - r.lo))) END AS INT) AS bin
  FROM day0 d JOIN rng r ON r.path = d.path
)
SELECT path, bin, lo + (bin - 1) * width / 80 AS lower, lo + bin * width / 80 AS upper, count(*) AS count
FROM binned GROUP BY path, bin, lo, width"""

BREAKS_CTE = """
ranked AS (
  SELECT path, value, row_number() OVER (PARTITION BY path ORDER BY value) AS r,
         count(*) OVER (PARTITION BY path) AS n_values
  FROM day0
),
sizes AS (SELECT DISTINCT path, n_values FROM ranked),
breaks AS (
  SELECT s.path, CAST(k AS INT) AS k, CAST(r.value AS DOUBLE) AS break_value
  FROM sizes s, range(1, 32769) ks(k), ranked r
  WHERE r.path = s.path AND r.r = (k * s.n_values + 32767) // 32768
)"""

QUANTILE_BREAKS_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE, DAY0_CTE, BREAKS_CTE) + "\nSELECT * FROM breaks"

COLOR_MAP_CTE = """
stops AS (
  SELECT DISTINCT ON (stop_index) position, red, green, blue, alpha
  FROM ramp_stops WHERE ramp = 'blue_to_red' ORDER BY stop_index
),
classes AS (
  SELECT path, k AS class_id, lag(break_value) OVER (PARTITION BY path ORDER BY k) AS lower,
         break_value AS upper, CAST(k - 1 AS DOUBLE) / 32767 AS p
  FROM breaks
),
bracket AS (
  SELECT c.*,
         (SELECT max(position) FROM stops WHERE position <= c.p) AS p0,
         (SELECT min(position) FROM stops WHERE position > c.p) AS p1
  FROM classes c
),
colored AS (
  SELECT b.path, b.class_id, b.lower, b.upper,
         CASE WHEN s1.position IS NULL OR s1.position = s0.position THEN 0.0
              ELSE (b.p - s0.position) / (s1.position - s0.position) END AS f,
         s0.red AS r0, s0.green AS g0, s0.blue AS b0, s0.alpha AS a0,
         coalesce(s1.red, s0.red) AS r1, coalesce(s1.green, s0.green) AS g1,
         coalesce(s1.blue, s0.blue) AS b1, coalesce(s1.alpha, s0.alpha) AS a1
  FROM bracket b JOIN stops s0 ON s0.position = b.p0 LEFT JOIN stops s1 ON s1.position = b.p1
),
color_map AS (
  SELECT path, class_id, lower, upper,
         CAST(floor(r0 + f * (r1 - r0) + 0.5) AS INT) AS red,
         CAST(floor(g0 + f * (g1 - g0) + 0.5) AS INT) AS green,
         CAST(floor(b0 + f * (b1 - b0) + 0.5) AS INT) AS blue,
         CAST(floor(a0 + f * (a1 - a0) + 0.5) AS INT) AS alpha
  FROM colored
)"""

COLOR_MAP_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE, DAY0_CTE, BREAKS_CTE, COLOR_MAP_CTE) + """
SELECT *, CAST(red AS BIGINT) * 16777216 + green * 65536 + blue * 256 + alpha AS rgba FROM color_map"""

COLORIZE_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE, DAY0_CTE, BREAKS_CTE, COLOR_MAP_CTE) + """,
cm AS (SELECT *, CAST(red AS BIGINT) * 16777216 + green * 65536 + blue * 256 + alpha AS rgba FROM color_map),
cells0 AS (SELECT path, y, x, value FROM selected WHERE t = 0),
hit AS (
  SELECT c.path, c.y, c.x, min(m.class_id) AS class_id
  FROM cells0 c JOIN cm m ON m.path = c.path AND m.upper >= c.value
  GROUP BY c.path, c.y, c.x
)
SELECT c.path, c.y, c.x, h.class_id, coalesce(m.rgba, 0) AS rgba
FROM cells0 c LEFT JOIN hit h ON h.path = c.path AND h.y = c.y AND h.x = c.x
LEFT JOIN cm m ON m.path = h.path AND m.class_id = h.class_id"""

REQUEST_STATUS_SQL = _with(CATALOG_CTE, GRIDS_CTE, ZONES_CTE, POINTS_CTE, NEAREST_CTE) + """
SELECT p.request_id, p.program,
  CASE WHEN p.program = 'dump' THEN
         CASE WHEN NOT EXISTS (SELECT 1 FROM grid_tiles t WHERE t.path = p.nc_path) THEN 'unknown_file' ELSE 'ok' END
       WHEN NOT EXISTS (SELECT 1 FROM nc_variables v WHERE v.path = p.nc_path) THEN 'unknown_file'
       WHEN NOT EXISTS (SELECT 1 FROM selection s WHERE s.path = p.nc_path) THEN 'no_variable'
       WHEN NOT coalesce((SELECT regular FROM grids g WHERE g.path = p.nc_path), false) THEN 'irregular_grid'
       WHEN p.zones_path IS NULL
         OR NOT EXISTS (SELECT 1 FROM zparsed z WHERE z.zone_path = p.zones_path AND z.ok AND z.ftype = 'ARRAY')
         THEN 'bad_zone_file'
       WHEN NOT EXISTS (SELECT 1 FROM first_zones f WHERE f.zone_path = p.zones_path) THEN 'no_zone'
       WHEN NOT p.valid THEN 'bad_point'
       WHEN NOT EXISTS (SELECT 1 FROM nearest n WHERE n.request_id = p.request_id) THEN 'off_grid'
       ELSE 'ok' END AS status
FROM points p"""

POINT_SERIES_REPORT_SQL = f"""
WITH status AS ({REQUEST_STATUS_SQL}), nearest AS ({NEAREST_CELL_SQL}), series AS ({SAMPLE_POINTS_SQL})
SELECT s.request_id, s.t, k.status, n.lat, n.lon, s.value
FROM series s JOIN nearest n ON n.request_id = s.request_id
JOIN status k ON k.request_id = s.request_id AND k.status IN ('bad_zone_file', 'no_zone')"""

REGION_REPORT_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE, ZONES_CTE, COVERAGE_CTE, POINTS_CTE, NEAREST_CTE) + f""",
cov AS ({_coverage(False)}),
rq AS (
  SELECT p.request_id, p.nc_path AS path, f.zone_path, f.ordinal
  FROM points p JOIN first_zones f ON f.zone_path = p.zones_path
  JOIN grids g ON g.path = p.nc_path AND g.regular
  WHERE p.program = 'report' AND EXISTS (SELECT 1 FROM selection s WHERE s.path = p.nc_path)
),
days AS (SELECT DISTINCT path, t FROM selected),
stats AS (
  SELECT c.zone_path, c.ordinal, c.path, s.t, count(s.value) AS n_valid,
         CAST(min(s.value) AS DOUBLE) AS zone_min, avg(CAST(s.value AS DOUBLE)) AS zone_mean,
         CAST(max(s.value) AS DOUBLE) AS zone_max
  FROM cov c JOIN selected s ON s.path = c.path AND s.y = c.y AND s.x = c.x
  GROUP BY c.zone_path, c.ordinal, c.path, s.t
),
pv AS (
  SELECT n.request_id, s.t, s.value FROM nearest n JOIN selected s ON s.path = n.path AND s.y = n.y AND s.x = n.x
)
SELECT r.request_id, d.t, coalesce(st.n_valid, 0) AS n_valid, st.zone_min, st.zone_mean, st.zone_max,
       pv.value AS point_value
FROM rq r JOIN days d ON d.path = r.path
LEFT JOIN stats st ON st.zone_path = r.zone_path AND st.ordinal = r.ordinal AND st.path = r.path AND st.t = d.t
LEFT JOIN pv ON pv.request_id = r.request_id AND pv.t = d.t"""

SERIES_REPORT_SQL = f"""
WITH rr AS ({REGION_REPORT_SQL})
SELECT request_id, 'MINS' AS series, t, zone_min AS value FROM rr
UNION ALL SELECT request_id, 'MEANS', t, zone_mean FROM rr
UNION ALL SELECT request_id, 'MAXS', t, zone_max FROM rr
UNION ALL SELECT request_id, 'VALUES', t, CAST(point_value AS DOUBLE) FROM rr"""

CLIMATE_INDICES_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE) + """,
valid AS (
  SELECT path, variable, y, x, t, lat, lon, CAST(value AS DOUBLE) AS v FROM curated
  WHERE value IS NOT NULL AND variable IN ('tasmin', 'tasmax', 'pr')
),
dry AS (
  SELECT path, variable, y, x, t - row_number() OVER (PARTITION BY path, variable, y, x ORDER BY t) AS spell
  FROM valid WHERE variable = 'pr' AND v * 86400 < 1
),
spells AS (
  SELECT path, variable, y, x, max(n) AS longest
  FROM (SELECT path, variable, y, x, count(*) AS n FROM dry GROUP BY path, variable, y, x, spell) GROUP BY path, variable, y, x
),
cell AS (
  SELECT path, variable, y, x, any_value(lat) AS lat, any_value(lon) AS lon, count(*) AS n_valid,
         CAST(count(*) FILTER (WHERE v < 273.15) AS DOUBLE) AS frost, CAST(count(*) FILTER (WHERE v > 298.15) AS DOUBLE) AS summer,
         min(v) AS low, max(v) AS high, sum(v * 86400) AS total
  FROM valid GROUP BY path, variable, y, x
)
SELECT path, variable, y, x, 'frost_days' AS index_name, lat, lon, n_valid, frost AS value FROM cell WHERE variable = 'tasmin'
UNION ALL SELECT path, variable, y, x, 'coldest_night', lat, lon, n_valid, low FROM cell WHERE variable = 'tasmin'
UNION ALL SELECT path, variable, y, x, 'summer_days', lat, lon, n_valid, summer FROM cell WHERE variable = 'tasmax'
UNION ALL SELECT path, variable, y, x, 'hottest_day', lat, lon, n_valid, high FROM cell WHERE variable = 'tasmax'
UNION ALL SELECT path, variable, y, x, 'total_mm', lat, lon, n_valid, total FROM cell WHERE variable = 'pr'
UNION ALL SELECT c.path, c.variable, c.y, c.x, 'longest_dry_spell', c.lat, c.lon, c.n_valid, CAST(coalesce(s.longest, 0) AS DOUBLE)
FROM cell c LEFT JOIN spells s USING (path, variable, y, x) WHERE c.variable = 'pr'"""

GAP_FREE_SERIES_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE) + """,
valid AS (
  SELECT path, variable, y, x, t, CAST(value AS DOUBLE) AS v FROM curated WHERE value IS NOT NULL AND variable IN ('tasmin', 'tasmax')
),
days AS (
  SELECT c.*, CAST(r.t AS INT) AS t, h.nt_decl AS nt FROM (SELECT DISTINCT path, variable, y, x FROM valid) c
  JOIN headers h ON h.path = c.path AND h.variable = c.variable JOIN range(0, 4000) r(t) ON r.t < h.nt_decl
),
around AS (
  SELECT d.*, v.v,
         max(CASE WHEN v.v IS NOT NULL THEN d.t END) OVER before AS t0, max_by(v.v, CASE WHEN v.v IS NOT NULL THEN d.t END) OVER before AS v0,
         min(CASE WHEN v.v IS NOT NULL THEN d.t END) OVER after AS t1, min_by(v.v, CASE WHEN v.v IS NOT NULL THEN d.t END) OVER after AS v1
  FROM days d LEFT JOIN valid v ON v.path = d.path AND v.variable = d.variable AND v.y = d.y AND v.x = d.x AND v.t = d.t
  WINDOW before AS (PARTITION BY d.path, d.variable, d.y, d.x ORDER BY d.t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY d.path, d.variable, d.y, d.x ORDER BY d.t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT path, variable, y, x, t, CASE WHEN v IS NOT NULL THEN v ELSE v0 + (v1 - v0) * (t - t0) / (t1 - t0) END AS value,
       CAST(CASE WHEN v IS NOT NULL THEN 0 ELSE coalesce(t1, nt) - coalesce(t0, -1) - 1 END AS INT) AS gap_days
FROM around"""

DATES_CTE = """
dates AS (
  SELECT path, idx AS t, DATE '1950-01-01' + CAST(floor(coord) AS INT) AS date FROM ax WHERE axis = 'time'
)"""

MONTHLY_GRIDS_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE, DATES_CTE) + """
SELECT c.path, c.variable, CAST(date_trunc('month', d.date) AS DATE) AS month, c.y, c.x, count(*) AS n_days, count(c.value) AS n_valid,
       avg(CAST(c.value AS DOUBLE)) AS mean_value, min(c.value) AS min_value, max(c.value) AS max_value
FROM curated c JOIN dates d ON d.path = c.path AND d.t = c.t
GROUP BY c.path, c.variable, month, c.y, c.x"""

TIME_BLOCKS_SQL = _with(CATALOG_CTE, GRIDS_CTE, CURATED_CTE) + """,
parts AS (
  SELECT DISTINCT c.path, c.variable, c.y // 4 * 4 AS y_start, c.x // 4 * 4 AS x_start,
         least(4, h.ny_decl - c.y // 4 * 4) AS n_rows, least(4, h.nx_decl - c.x // 4 * 4) AS n_cols, h.nt_decl AS n_days
  FROM curated c JOIN headers h ON h.path = c.path AND h.variable = c.variable
),
places AS (
  SELECT p.*, i.i, y_start + i.i // n_days // n_cols AS y, x_start + i.i // n_days % n_cols AS x, i.i % n_days AS t
  FROM parts p, range(0, 16 * 366) i(i) WHERE i.i < n_rows * n_cols * n_days
)
SELECT p.path, p.variable, p.y_start, p.x_start, CAST(p.n_rows AS INT) AS n_rows, CAST(p.n_cols AS INT) AS n_cols,
       CAST(p.n_days AS INT) AS n_days, list(c.value ORDER BY p.i) AS values
FROM places p LEFT JOIN curated c ON c.path = p.path AND c.variable = p.variable AND c.t = p.t AND c.y = p.y AND c.x = p.x
GROUP BY ALL"""

REGRID_TILES_SQL = TILES_CTE + f""",
{GRIDS_CTE.strip()},
pixels AS (
  SELECT path, t, n_cols, unnest(range(0, len(pixels))) AS k, unnest(pixels) AS v, fill_value FROM tiles_fill WHERE status = 'ok'
),
placed AS (
  SELECT p.path, p.t, la.coord AS lat, {_signed("lo.coord")} AS lon, CASE WHEN NOT ({_isnan("p.v")} OR (p.fill_value IS NOT NULL AND p.v = p.fill_value)) THEN p.v END AS value
  FROM pixels p JOIN ax la ON la.path = p.path AND la.axis = 'lat' AND la.idx = p.k // p.n_cols
  JOIN ax lo ON lo.path = p.path AND lo.axis = 'lon' AND lo.idx = p.k % p.n_cols
)
SELECT path, t, floor(lat * 4) / 4 + 0.125 AS lat, floor(lon * 4) / 4 + 0.125 AS lon, count(*) AS n_pixels, count(value) AS n_valid,
       avg(CAST(value AS DOUBLE)) AS mean_value
FROM placed GROUP BY ALL"""

ENSEMBLE_ZONE_SERIES_SQL = f"""
WITH stats AS ({ZONAL_DAILY_STATS_SQL}),
named AS (SELECT *, string_split(string_split(path, '/')[-1], '_') AS parts FROM stats WHERE zone_mean IS NOT NULL),
times AS (SELECT DISTINCT path, idx AS t, DATE '1950-01-01' + CAST(floor(coord) AS INT) AS date FROM nc_axes WHERE axis = 'time')
SELECT zone_path, ordinal, variable, parts[4] AS scenario, date, count(*) AS n_runs, avg(zone_mean) AS run_mean, min(zone_mean) AS run_min, max(zone_mean) AS run_max
FROM named JOIN times USING (path, t) WHERE len(parts) = 6 GROUP BY ALL"""

SHARED_ZONE_MASKS_SQL = f"""
WITH cov AS ({ZONE_COVERAGE_SQL}),
axes AS (
  SELECT path, list(coord ORDER BY idx) FILTER (WHERE axis = 'lat') AS lats, list({_signed("coord")} ORDER BY idx) FILTER (WHERE axis = 'lon') AS lons
  FROM (SELECT DISTINCT path, axis, idx, coord FROM nc_axes) WHERE path IN (SELECT path FROM ({GRID_AXES_SQL}) WHERE regular) GROUP BY path
),
grids_of AS (SELECT min(path) AS grid_path, count(*) AS n_files FROM axes GROUP BY lats, lons),
runs AS (
  SELECT c.*, g.n_files, x - row_number() OVER (PARTITION BY zone_path, ordinal, path, y ORDER BY x) AS run
  FROM cov c JOIN grids_of g ON g.grid_path = c.path
)
SELECT zone_path, ordinal, path AS grid_path, y, min(x) AS x_start, max(x) AS x_stop, n_files FROM runs GROUP BY zone_path, ordinal, path, y, run, n_files"""

_DAY_COLORS = f"""
WITH colors AS ({COLORIZE_SQL}),
grid AS (SELECT * FROM ({GRID_AXES_SQL}) WHERE regular AND path IN (SELECT path FROM colors))"""

OVERVIEW_IMAGE_PIXELS_SQL = _DAY_COLORS + """
SELECT g.path, CAST(r.r AS INT) AS row, CAST(c.c AS INT) AS col, coalesce(k.rgba, 0) AS rgba
FROM grid g JOIN range(0, 2000) r(r) ON r.r < g.ny JOIN range(0, 2000) c(c) ON c.c < g.nx
LEFT JOIN colors k ON k.path = g.path AND k.y = CASE WHEN g.dlat > 0 THEN g.ny - 1 - r.r ELSE r.r END
 AND k.x = CASE WHEN g.dlon > 0 THEN c.c ELSE g.nx - 1 - c.c END"""

ZONE_WINDOW_IMAGES_PIXELS_SQL = _DAY_COLORS + f""",
win AS ({ENVELOPE_TO_WINDOW_SQL}),
cov AS ({ZONE_COVERAGE_SQL})
SELECT w.zone_path, w.ordinal, w.path, w.x_start,
       CAST(CASE WHEN g.dlat > 0 THEN w.y_stop - yy.y ELSE yy.y - w.y_start END AS INT) AS row,
       CAST(CASE WHEN g.dlon > 0 THEN xx.x - w.x_start ELSE w.x_stop - xx.x END AS INT) AS col,
       CASE WHEN v.y IS NULL THEN 0 ELSE coalesce(k.rgba, 0) END AS rgba
FROM win w JOIN grid g ON g.path = w.path
JOIN range(0, 2000) yy(y) ON yy.y BETWEEN w.y_start AND w.y_stop JOIN range(0, 2000) xx(x) ON xx.x BETWEEN w.x_start AND w.x_stop
LEFT JOIN cov v ON v.zone_path = w.zone_path AND v.ordinal = w.ordinal AND v.path = w.path AND v.y = yy.y AND v.x = xx.x
LEFT JOIN colors k ON k.path = w.path AND k.y = yy.y AND k.x = xx.x"""

ORACLES = {
    "gap_free_series": GAP_FREE_SERIES_SQL,
    "point_series_report": POINT_SERIES_REPORT_SQL,
    "grid_catalog": GRID_CATALOG_SQL,
    "select_variable": SELECT_VARIABLE_SQL,
    "fill_values": FILL_VALUES_SQL,
    "grid_axes": GRID_AXES_SQL,
    "wrap_longitude": WRAP_LONGITUDE_SQL,
    "quarantine_cells": QUARANTINE_CELLS_SQL,
    "fill_to_null": FILL_TO_NULL_SQL,
    "ingest_cells": INGEST_CELLS_SQL,
    "upsert_late_cells": INGEST_CELLS_SQL,
    "late_corrections": LATE_CORRECTIONS_SQL,
    "missing_cells_report": MISSING_CELLS_REPORT_SQL,
    "file_completeness": FILE_COMPLETENESS_SQL,
    "count_tiles": COUNT_TILES_SQL,
    "describe_tiles": DESCRIBE_TILES_SQL,
    "tiles_to_cells": TILES_TO_CELLS_SQL,
    "scan_time_range": SCAN_TIME_RANGE_SQL,
    "tile_dump": TILE_DUMP_SQL,
    "parse_points": PARSE_POINTS_SQL,
    "nearest_cell": NEAREST_CELL_SQL,
    "sample_points": SAMPLE_POINTS_SQL,
    "scan_timestep": SCAN_TIMESTEP_SQL,
    "first_tile": FIRST_TILE_SQL,
    "north_up": NORTH_UP_SQL,
    "read_zones": READ_ZONES_SQL,
    "first_zone": FIRST_ZONE_SQL,
    "zone_envelope": ZONE_ENVELOPE_SQL,
    "envelope_to_window": ENVELOPE_TO_WINDOW_SQL,
    "window_extent": WINDOW_EXTENT_SQL,
    "zone_coverage": ZONE_COVERAGE_SQL,
    "zone_coverage_shifted": ZONE_COVERAGE_SHIFTED_SQL,
    "zone_cell_counts": ZONE_CELL_COUNTS_SQL,
    "value_histogram": VALUE_HISTOGRAM_SQL,
    "quantile_breaks": QUANTILE_BREAKS_SQL,
    "color_map": COLOR_MAP_SQL,
    "colorize": COLORIZE_SQL,
    "request_status": REQUEST_STATUS_SQL,
    "region_report": REGION_REPORT_SQL,
    "series_report": SERIES_REPORT_SQL,
    "climate_indices": CLIMATE_INDICES_SQL,
    "monthly_grids": MONTHLY_GRIDS_SQL,
    "time_blocks": TIME_BLOCKS_SQL,
    "regrid_tiles": REGRID_TILES_SQL,
    "shared_zone_masks": SHARED_ZONE_MASKS_SQL,
    "overview_image_pixels": OVERVIEW_IMAGE_PIXELS_SQL,
    "zone_window_images_pixels": ZONE_WINDOW_IMAGES_PIXELS_SQL,
}
