"""DuckDB SQL stating what the tree queries return, written independently of the Spark plans.

The views are named like the input tables.  Interpolation here uses ASOF
joins (nearest anchor at or before, and at or after, each grid year) where
the Spark plan uses windows, so the two are independent statements of the
same rule.  Tests run both and compare.
"""

TREE_CTES = """
WITH nodes AS (
    SELECT node_path AS path FROM sdf_targets
    UNION SELECT node_path FROM sdf_intensities
    UNION SELECT node_path FROM sdf_indicators
),
segs AS (
    SELECT path, CASE WHEN path = '/' THEN []::VARCHAR[] ELSE string_split(path, '/')[2:] END AS s FROM nodes
),
inner_nodes AS (
    SELECT DISTINCT CASE WHEN k = 0 THEN '/' ELSE '/' || array_to_string(s[1:k], '/') END AS path
    FROM (SELECT s, unnest(range(0, len(s))) AS k FROM segs)
),
leaves AS (
    SELECT DISTINCT node_path AS path FROM sdf_targets WHERE node_path NOT IN (SELECT path FROM inner_nodes)
),
closure AS (
    SELECT path AS leaf, CASE WHEN k = 0 THEN '/' ELSE '/' || array_to_string(s[1:k], '/') END AS ancestor, k AS depth
    FROM (SELECT path, s, unnest(range(0, len(s) + 1)) AS k
          FROM (SELECT path, CASE WHEN path = '/' THEN []::VARCHAR[] ELSE string_split(path, '/')[2:] END AS s
                FROM leaves))
),
leaf_targets AS (
    SELECT DISTINCT node_path AS leaf, category, specific, year, target
    FROM sdf_targets WHERE node_path IN (SELECT path FROM leaves)
),
grid AS (
    SELECT leaf, year, min(year) OVER (PARTITION BY leaf) AS first_year
    FROM (SELECT DISTINCT leaf, year FROM leaf_targets)
),
targeted AS (SELECT DISTINCT leaf, category, specific FROM leaf_targets),
int_cells AS (SELECT DISTINCT node_path, file_year, category, specific, resource, intensity FROM sdf_intensities),
fac_cells AS (SELECT DISTINCT node_path, file_year, resource, indicator, factor FROM sdf_indicators),
int_res AS (SELECT DISTINCT c.leaf, i.resource FROM closure c JOIN sdf_intensities i ON i.node_path = c.ancestor),
fac_res AS (SELECT DISTINCT c.leaf, f.resource FROM closure c JOIN sdf_indicators f ON f.node_path = c.ancestor),
common AS (SELECT * FROM int_res INTERSECT SELECT * FROM fac_res),
inherited AS (
    SELECT c.leaf, i.file_year, i.category, i.specific, i.resource,
           arg_max(i.intensity, CASE WHEN i.intensity IS NULL THEN -1 ELSE c.depth END) AS v
    FROM closure c JOIN int_cells i ON i.node_path = c.ancestor GROUP BY ALL
),
inherited_f AS (
    SELECT c.leaf, f.file_year, f.resource, f.indicator,
           arg_max(f.factor, CASE WHEN f.factor IS NULL THEN -1 ELSE c.depth END) AS v
    FROM closure c JOIN fac_cells f ON f.node_path = c.ancestor GROUP BY ALL
),
series AS (
    SELECT h.leaf, h.file_year, h.category || chr(31) || h.specific || chr(31) || h.resource AS sk, h.v
    FROM inherited h JOIN targeted USING (leaf, category, specific) JOIN common USING (leaf, resource)
),
series_f AS (
    SELECT h.leaf, h.file_year, h.resource || chr(31) || h.indicator AS sk, h.v
    FROM inherited_f h JOIN common USING (leaf, resource)
),
all_series AS (
    SELECT 'i' AS kind, * FROM series UNION ALL SELECT 'f' AS kind, * FROM series_f
),
candidates AS (
    SELECT a.kind, a.leaf, a.sk, CASE WHEN a.file_year = 0 THEN g.first_year ELSE a.file_year END AS year, a.v,
           CASE WHEN a.file_year <> 0 AND a.v IS NOT NULL THEN 2 WHEN a.file_year = 0 THEN 1 ELSE 0 END AS prio
    FROM all_series a JOIN (SELECT DISTINCT leaf, first_year FROM grid) g USING (leaf)
),
anchors AS (
    SELECT kind, leaf, sk, year, arg_max(v, prio) AS v FROM candidates
    WHERE (leaf, year) IN (SELECT leaf, year FROM grid)
    GROUP BY ALL HAVING arg_max(v, prio) IS NOT NULL
),
dense AS (
    SELECT s.kind, s.leaf, s.sk, g.year
    FROM (SELECT DISTINCT kind, leaf, sk FROM all_series) s JOIN grid g USING (leaf)
),
with_prev AS (
    SELECT d.*, a.year AS y0, a.v AS v0 FROM dense d ASOF LEFT JOIN anchors a
      ON d.kind = a.kind AND d.leaf = a.leaf AND d.sk = a.sk AND d.year >= a.year
),
with_next AS (
    SELECT d.*, a.year AS y1, a.v AS v1 FROM with_prev d
    ASOF LEFT JOIN (SELECT kind, leaf, sk, -year AS ny, year, v FROM anchors) a
      ON d.kind = a.kind AND d.leaf = a.leaf AND d.sk = a.sk AND -d.year >= a.ny
),
resolved_all AS (
    SELECT kind, leaf, year, string_split(sk, chr(31)) AS parts,
           CASE WHEN y0 IS NULL THEN NULL WHEN y0 = year THEN v0 WHEN y1 IS NULL THEN v0
                ELSE v0 + (v1 - v0) * (year - y0)::DOUBLE / (y1 - y0)::DOUBLE END AS v
    FROM with_next
),
resolved AS (
    SELECT leaf, year, parts[1] AS category, parts[2] AS specific, parts[3] AS resource, v AS intensity
    FROM resolved_all WHERE kind = 'i'
),
resolved_f AS (
    SELECT leaf, year, parts[1] AS resource, parts[2] AS indicator, v AS factor FROM resolved_all WHERE kind = 'f'
),
demand AS (
    SELECT r.leaf AS path, r.year, r.category, r.specific, r.resource, t.target * r.intensity AS demand
    FROM resolved r JOIN leaf_targets t USING (leaf, category, specific, year)
),
impacts AS (
    SELECT d.path, d.year, f.indicator, d.category, d.specific, d.resource, d.demand * f.factor AS impact
    FROM demand d JOIN resolved_f f ON f.leaf = d.path AND f.year = d.year AND f.resource = d.resource
),
per_year AS (
    SELECT path, year, resource, coalesce(sum(demand), 0.0) AS demand FROM demand GROUP BY ALL
),
impact_per_year AS (
    SELECT path, indicator, year, resource, coalesce(sum(impact), 0.0) AS impact FROM impacts GROUP BY ALL
)
"""

LEAF_NODES = TREE_CTES + """
SELECT leaf AS path, list(DISTINCT year ORDER BY year) AS years, count(DISTINCT (category, specific)) AS n_techs
FROM leaf_targets GROUP BY leaf
"""

YEAR_GRID = TREE_CTES + "SELECT leaf AS path, year, first_year, year = first_year AS is_first FROM grid"

INHERIT_INTENSITIES = TREE_CTES + """
SELECT leaf AS path, file_year, category, specific, resource, v AS intensity FROM inherited
"""

INHERIT_FACTORS = TREE_CTES + "SELECT leaf AS path, file_year, resource, indicator, v AS factor FROM inherited_f"

COMMON_RESOURCES = TREE_CTES + "SELECT leaf AS path, resource FROM common"

RESOLVE_INTENSITIES = TREE_CTES + """
SELECT leaf AS path, year, category, specific, resource, intensity FROM resolved
"""

RESOLVE_FACTORS = TREE_CTES + "SELECT leaf AS path, year, resource, indicator, factor FROM resolved_f"

MATERIAL_DEMAND = TREE_CTES + "SELECT * FROM demand"

MATERIAL_IMPACTS = TREE_CTES + "SELECT * FROM impacts"

DEMAND_OVER_YEARS = TREE_CTES + """
SELECT * FROM per_year
WHERE (path, resource) IN (SELECT path, resource FROM per_year GROUP BY ALL HAVING bool_or(demand <> 0))
"""

DEMAND_BY_RESOURCE = TREE_CTES + """
SELECT path, resource, coalesce(sum(demand), 0.0) AS demand FROM demand GROUP BY ALL HAVING coalesce(sum(demand), 0.0) > 0
"""

RANK_MATERIALS = TREE_CTES + """
SELECT path, resource, demand,
       CAST(row_number() OVER (PARTITION BY path ORDER BY demand DESC, resource) AS INTEGER) AS rank
FROM (SELECT path, resource, coalesce(sum(demand), 0.0) AS demand FROM demand GROUP BY ALL)
WHERE demand > 0
"""

CO2_BY_MATERIAL_YEAR = TREE_CTES + """
SELECT path, year, resource, impact AS co2 FROM impact_per_year
WHERE indicator = 'GWP100 (kgCO2e/kg)'
  AND (path, indicator, resource) IN (
      SELECT path, indicator, resource FROM impact_per_year GROUP BY ALL HAVING bool_or(impact <> 0))
"""

IMPACT_BY_RESOURCE = TREE_CTES + """
SELECT path, indicator, resource, coalesce(sum(impact), 0.0) AS impact FROM impacts GROUP BY ALL
HAVING coalesce(sum(impact), 0.0) <> 0
"""

DEMAND_CHANGE = TREE_CTES + """
SELECT path, year, resource, demand,
       lag(year) OVER (PARTITION BY path, resource ORDER BY year) AS previous_year,
       demand - lag(demand) OVER (PARTITION BY path, resource ORDER BY year) AS change
FROM per_year
"""

GROUP_MATERIAL_DEMAND = TREE_CTES + """
SELECT coalesce(string_split(path, '/')[2], '') AS "group", year, resource, coalesce(sum(demand), 0.0) AS demand
FROM demand GROUP BY ALL
"""

SPLIT_UNITS = """
SELECT DISTINCT units,
       CASE WHEN strpos(units, '/') = 0 THEN units ELSE substr(units, 1, strpos(units, '/') - 1) END AS material_unit,
       CASE WHEN strpos(units, '/') = 0 THEN NULL ELSE substr(units, strpos(units, '/') + 1) END AS production_unit
FROM material_db WHERE units IS NOT NULL
"""

BUILD_TECH_MAP = """
SELECT system, variable, arg_max(category, sheet_row) AS category, arg_max(tech_name, sheet_row) AS specific
FROM (
    SELECT 'energy' AS system, energy_variable AS variable, sheet_row, category, tech_name FROM tech_codes
    UNION ALL
    SELECT 'iam', iam_variable, sheet_row, category, tech_name FROM tech_codes
) WHERE variable IS NOT NULL AND category IS NOT NULL AND tech_name IS NOT NULL
GROUP BY ALL
"""

UNPIVOT_IAM_RESULTS = """
SELECT row_id, CAST(substr(name, 2) AS INTEGER) AS year,
       value * CASE WHEN source_format = 'tiam' AND unit = 'EJ/yr' THEN 31709.792
                    WHEN source_format = 'tiam' AND unit = 'GW' THEN 1000.0
                    WHEN source_format = 'iamc' AND unit = 'GW/yr' THEN 1000.0 ELSE 1.0 END AS value
FROM (UNPIVOT (SELECT row_id, unit, source_format, COLUMNS('^y[0-9]+$') FROM iam_results)
      ON COLUMNS('^y[0-9]+$') INTO NAME name VALUE value)
WHERE value IS NOT NULL
"""

MATERIALS_FACTOR_IMPORT = """
WITH rows AS (SELECT DISTINCT material_code AS resource, indicator, value FROM material_factors)
SELECT '/' AS path, 0 AS file_year, resource, indicator, value AS factor FROM rows
WHERE resource NOT IN (SELECT resource FROM rows WHERE value IS NULL)
"""

UPSERT_SCENARIO_TARGETS = """
WITH clean AS (
    SELECT * FROM iam_results
    WHERE model IS NOT NULL AND scenario IS NOT NULL AND region IS NOT NULL AND variable IS NOT NULL
),
winners AS (
    SELECT * FROM clean QUALIFY row_number() OVER (
        PARTITION BY model, scenario, region, variable ORDER BY submitted_at DESC, row_id DESC) = 1
)
SELECT DISTINCT model, scenario, region, variable, CAST(substr(name, 2) AS INTEGER) AS year, value, unit,
       row_id, submitted_at
FROM (UNPIVOT (SELECT model, scenario, region, variable, unit, row_id, submitted_at, COLUMNS('^y[0-9]+$')
               FROM winners) ON COLUMNS('^y[0-9]+$') INTO NAME name VALUE value)
WHERE value IS NOT NULL
"""

# Query name -> SQL.
BY_QUERY = {
    "leaf_nodes": LEAF_NODES,
    "year_grid": YEAR_GRID,
    "inherit_intensities": INHERIT_INTENSITIES,
    "inherit_factors": INHERIT_FACTORS,
    "common_resources": COMMON_RESOURCES,
    "resolve_intensities": RESOLVE_INTENSITIES,
    "resolve_factors": RESOLVE_FACTORS,
    "material_impacts": MATERIAL_IMPACTS,
    "demand_over_years": DEMAND_OVER_YEARS,
    "demand_by_resource": DEMAND_BY_RESOURCE,
    "rank_materials": RANK_MATERIALS,
    "co2_by_material_year": CO2_BY_MATERIAL_YEAR,
    "impact_by_resource": IMPACT_BY_RESOURCE,
    "group_material_demand": GROUP_MATERIAL_DEMAND,
    "demand_change": DEMAND_CHANGE,
    "split_units": SPLIT_UNITS,
    "build_tech_map": BUILD_TECH_MAP,
    "unpivot_iam_results": UNPIVOT_IAM_RESULTS,
    "materials_factor_import": MATERIALS_FACTOR_IMPORT,
    "upsert_scenario_targets": UPSERT_SCENARIO_TARGETS,
    "stream_scenario_submissions": UPSERT_SCENARIO_TARGETS,
}

GEO_CTES = """
WITH members AS (
    SELECT r.set_name, c.name, c.alpha_2, c.alpha_3 FROM country_sets r JOIN countries c
      ON (r.kind = 'region' AND c.region = r.member) OR (r.kind = 'sub_region' AND c.sub_region = r.member)
      OR (r.kind = 'intermediate_region' AND c.intermediate_region = r.member)
      OR (r.kind = 'country' AND c.name = r.member)
    UNION ALL
    SELECT set_name, member, alpha_2, alpha_3 FROM country_sets WHERE kind = 'custom'
),
expanded AS (
    SELECT set_name, name, min(alpha_2) AS alpha_2, min(alpha_3) AS alpha_3 FROM members GROUP BY ALL
),
ids AS (
    SELECT CASE WHEN set_name = '__root__' THEN '/' || name ELSE '/' || set_name || '/' || name END AS path,
           name, alpha_2, alpha_3 FROM expanded
),
country_paths AS (
    SELECT 'name' AS identifier_kind, name AS identifier, path FROM ids
    UNION SELECT 'alpha_2', alpha_2, path FROM ids WHERE alpha_2 IS NOT NULL
    UNION SELECT 'alpha_3', alpha_3, path FROM ids WHERE alpha_3 IS NOT NULL
),
lookup AS (
    SELECT member AS identifier, path, 'alias' AS matched_by, 0 AS priority FROM country_sets WHERE kind = 'alias'
    UNION ALL
    SELECT identifier, path, identifier_kind,
           CASE identifier_kind WHEN 'name' THEN 1 WHEN 'alpha_2' THEN 2 ELSE 3 END FROM country_paths
),
locations AS (
    SELECT l.location, arg_min(k.path, k.priority) AS path, arg_min(k.matched_by, k.priority) AS matched_by
    FROM (SELECT DISTINCT location FROM material_db WHERE location IS NOT NULL) l
    LEFT JOIN lookup k ON k.identifier = l.location GROUP BY l.location
)
"""

EXPAND_COUNTRY_SETS = GEO_CTES + "SELECT * FROM expanded"

COUNTRY_PATHS = GEO_CTES + "SELECT * FROM country_paths"

RESOLVE_LOCATION = GEO_CTES + "SELECT * FROM locations"

MISSING_COUNTRIES = GEO_CTES + """
SELECT name, alpha_2, alpha_3 FROM countries WHERE name NOT IN (SELECT name FROM expanded)
"""

CHECK_COUNTRY_SETS = GEO_CTES + """
SELECT DISTINCT 'unknown_member' AS "check", 'error' AS severity, r.set_name, r.member AS detail
FROM country_sets r
WHERE (r.kind = 'region' AND r.member NOT IN (SELECT region FROM countries WHERE region IS NOT NULL))
   OR (r.kind = 'sub_region' AND r.member NOT IN (SELECT sub_region FROM countries WHERE sub_region IS NOT NULL))
   OR (r.kind = 'intermediate_region'
       AND r.member NOT IN (SELECT intermediate_region FROM countries WHERE intermediate_region IS NOT NULL))
   OR (r.kind = 'country' AND r.member NOT IN (SELECT name FROM countries))
UNION ALL
SELECT 'overlap', 'error', min(set_name), name FROM expanded GROUP BY name HAVING count(DISTINCT set_name) > 1
"""

NODE_TECH_METADATA = """
WITH picks AS (
    SELECT node_path AS path, category, specific,
           arg_min(description, (file_year <> 0, -file_year, description))
               FILTER (WHERE description IS NOT NULL) AS description,
           arg_min(material_unit, (file_year <> 0, -file_year, material_unit))
               FILTER (WHERE material_unit IS NOT NULL) AS material_unit,
           arg_min(production_unit, (file_year <> 0, -file_year, production_unit))
               FILTER (WHERE production_unit IS NOT NULL) AS production_unit
    FROM sdf_intensities GROUP BY ALL
)
SELECT * FROM picks
"""

CHECK_YEARLY_KEYS = """
SELECT DISTINCT 'intensities' AS kind, y.node_path AS path, y.file_year, y.category || '/' || y.specific AS key
FROM sdf_intensities y
WHERE y.file_year <> 0 AND NOT EXISTS (
    SELECT 1 FROM sdf_intensities b WHERE b.file_year = 0 AND b.node_path = y.node_path
      AND b.category = y.category AND b.specific = y.specific)
UNION ALL
SELECT DISTINCT 'indicators', y.node_path, y.file_year, y.resource
FROM sdf_indicators y
WHERE y.file_year <> 0 AND NOT EXISTS (
    SELECT 1 FROM sdf_indicators b WHERE b.file_year = 0 AND b.node_path = y.node_path AND b.resource = y.resource)
"""

DUPLICATE_TARGETS = """
SELECT node_path AS path, category, specific, year, count(*) AS n_cells,
       coalesce(list(DISTINCT target ORDER BY target) FILTER (WHERE target IS NOT NULL), []) AS "values"
FROM sdf_targets GROUP BY ALL
HAVING count(DISTINCT target) > 1 OR (count(target) > 0 AND count(target) < count(*))
"""

BY_QUERY.update({
    "expand_country_sets": EXPAND_COUNTRY_SETS,
    "country_paths": COUNTRY_PATHS,
    "resolve_location": RESOLVE_LOCATION,
    "missing_countries": MISSING_COUNTRIES,
    "check_country_sets": CHECK_COUNTRY_SETS,
    "node_tech_metadata": NODE_TECH_METADATA,
})

NODE_META_CTE = """,
node_meta AS (
    SELECT node_path AS path, category, specific,
           arg_min(description, (file_year <> 0, -file_year, description))
               FILTER (WHERE description IS NOT NULL) AS description,
           arg_min(material_unit, (file_year <> 0, -file_year, material_unit))
               FILTER (WHERE material_unit IS NOT NULL) AS material_unit,
           arg_min(production_unit, (file_year <> 0, -file_year, production_unit))
               FILTER (WHERE production_unit IS NOT NULL) AS production_unit
    FROM sdf_intensities GROUP BY ALL
),
leaf_meta AS (
    SELECT t.leaf AS path, t.category, t.specific,
           arg_max(m.description, c.depth) FILTER (WHERE m.description IS NOT NULL) AS description,
           arg_max(m.material_unit, c.depth) FILTER (WHERE m.material_unit IS NOT NULL) AS material_unit,
           arg_max(m.production_unit, c.depth) FILTER (WHERE m.production_unit IS NOT NULL) AS production_unit
    FROM targeted t JOIN closure c ON c.leaf = t.leaf
    LEFT JOIN node_meta m ON m.path = c.ancestor AND m.category = t.category AND m.specific = t.specific
    GROUP BY ALL
)
"""

LEAF_TECH_METADATA = TREE_CTES + NODE_META_CTE + "SELECT * FROM leaf_meta"

GLOBAL_TECH_METADATA = TREE_CTES + NODE_META_CTE + """
SELECT category, specific,
       arg_min(description, path) FILTER (WHERE description IS NOT NULL) AS description,
       arg_min(material_unit, path) FILTER (WHERE material_unit IS NOT NULL) AS material_unit,
       arg_min(production_unit, path) FILTER (WHERE production_unit IS NOT NULL) AS production_unit
FROM leaf_meta GROUP BY ALL
"""

REBASE_BASE_YEAR = TREE_CTES + """,
firsts AS (SELECT DISTINCT leaf, first_year FROM grid)
SELECT b.leaf AS path, f.first_year AS year, b.category, b.specific, b.resource,
       CASE WHEN y.v IS NOT NULL THEN y.v ELSE b.v END AS intensity, y.v IS NULL AS from_base
FROM inherited b JOIN firsts f USING (leaf)
LEFT JOIN inherited y ON y.leaf = b.leaf AND y.file_year = f.first_year AND y.category = b.category
     AND y.specific = b.specific AND y.resource = b.resource
WHERE b.file_year = 0
"""

PATH_TREE = TREE_CTES + """,
tree_nodes AS (SELECT DISTINCT ancestor AS node FROM closure),
with_parent AS (
    SELECT node, CASE WHEN node = '/' THEN 0 ELSE len(string_split(node, '/')) - 1 END AS depth,
           CASE WHEN node = '/' THEN NULL
                WHEN len(string_split(node, '/')) = 2 THEN '/'
                ELSE array_to_string(string_split(node, '/')[1:len(string_split(node, '/')) - 1], '/') END AS parent
    FROM tree_nodes
)
SELECT p.node, CAST(p.depth AS INTEGER) AS depth,
       (SELECT count(*) FROM with_parent c WHERE c.parent = p.node) AS n_children,
       p.node IN (SELECT path FROM leaves) AS is_leaf
FROM with_parent p
"""

SPLIT_PATH_LABELS = TREE_CTES + """,
parts AS (SELECT path, string_split(path, '/')[2:] AS s FROM leaves WHERE path <> '/')
SELECT path,
       CASE WHEN len(s) > 3 THEN '/' || array_to_string(s[1:len(s) - 3], '/') ELSE path END AS location,
       CASE WHEN len(s) > 3 THEN s[len(s) - 2] END AS model,
       CASE WHEN len(s) > 3 THEN s[len(s) - 1] END AS scenario,
       CASE WHEN len(s) > 3 THEN s[len(s)] END AS parameter
FROM parts
UNION ALL
SELECT path, path, NULL, NULL, NULL FROM leaves WHERE path = '/'
"""

NODE_ANCESTORS = """
WITH RECURSIVE nodes AS (
    SELECT node_path AS path FROM sdf_targets
    UNION SELECT node_path FROM sdf_intensities
    UNION SELECT node_path FROM sdf_indicators
),
segs AS (
    SELECT path, CASE WHEN path = '/' THEN []::VARCHAR[] ELSE string_split(path, '/')[2:] END AS s FROM nodes
),
all_nodes AS (
    SELECT DISTINCT CASE WHEN k = 0 THEN '/' ELSE '/' || array_to_string(s[1:k], '/') END AS path
    FROM (SELECT s, unnest(range(0, len(s) + 1)) AS k FROM segs)
),
edges AS (
    SELECT path AS node,
           CASE WHEN len(string_split(path, '/')) = 2 THEN '/'
                ELSE array_to_string(string_split(path, '/')[1:len(string_split(path, '/')) - 1], '/') END AS parent
    FROM all_nodes WHERE path <> '/'
),
closure_r(node, ancestor, distance) AS (
    SELECT node, parent, 1 FROM edges
    UNION ALL
    SELECT c.node, e.parent, c.distance + 1 FROM closure_r c JOIN edges e ON e.node = c.ancestor
)
SELECT node, ancestor, CAST(distance AS INTEGER) AS distance FROM closure_r
"""

SCENARIO_CTE = """,
labelled AS (
    SELECT d.*, string_split(d.path, '/')[2:] AS s FROM demand d
),
tails AS (
    SELECT *, '/' || array_to_string(s[1:len(s) - 3], '/') AS location, s[len(s) - 2] AS model,
           s[len(s) - 1] AS scenario, s[len(s)] AS parameter
    FROM labelled WHERE len(s) > 3
)
"""

SCENARIO_MATERIAL_TOTALS = TREE_CTES + SCENARIO_CTE + """
SELECT model, scenario, parameter, year, resource, coalesce(sum(demand), 0.0) AS demand,
       count(DISTINCT location) AS n_locations
FROM tails GROUP BY ALL
"""

CUMULATIVE_MATERIAL_DEMAND = TREE_CTES + """
SELECT path, year, resource, demand,
       sum(demand) OVER (PARTITION BY path, resource ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative
FROM per_year
"""

PEAK_DEMAND_YEAR = TREE_CTES + """,
pruned AS (
    SELECT * FROM per_year
    WHERE (path, resource) IN (SELECT path, resource FROM per_year GROUP BY ALL HAVING bool_or(demand <> 0))
)
SELECT path, resource, CAST(arg_max(year, (demand, -year)) AS INTEGER) AS peak_year, max(demand) AS peak_demand
FROM pruned GROUP BY ALL
"""

SELECT_VARIABLE_PREFIX = """
SELECT row_id,
       CASE WHEN starts_with(variable, 'Capacity|Electricity|') THEN 'Capacity|Electricity'
            ELSE 'Capacity Additions|Electricity' END AS parameter,
       CASE WHEN starts_with(variable, 'Capacity|Electricity|') THEN substr(variable, length('Capacity|Electricity|') + 1)
            ELSE substr(variable, length('Capacity Additions|Electricity|') + 1) END AS suffix
FROM iam_results
WHERE starts_with(variable, 'Capacity|Electricity|') OR starts_with(variable, 'Capacity Additions|Electricity|')
"""

MAP_TECHNOLOGIES = """
WITH tech_map AS (""" + BUILD_TECH_MAP + """),
pre AS (""" + SELECT_VARIABLE_PREFIX + """)
SELECT p.row_id, p.parameter, m.category, m.specific
FROM pre p JOIN tech_map m ON m.system = 'iam' AND m.variable = p.suffix
"""

UNMAPPED_VARIABLES = """
WITH tech_map AS (""" + BUILD_TECH_MAP + """),
pre AS (""" + SELECT_VARIABLE_PREFIX + """)
SELECT 'capacity_results' AS source, variable, count(*) AS n_rows FROM capacity_results
WHERE variable NOT IN (SELECT variable FROM tech_map WHERE system = 'energy') GROUP BY ALL
UNION ALL
SELECT 'iam_results', suffix, count(*) FROM pre
WHERE suffix NOT IN (SELECT variable FROM tech_map WHERE system = 'iam') GROUP BY ALL
"""

BY_QUERY.update({
    "leaf_tech_metadata": LEAF_TECH_METADATA,
    "global_tech_metadata": GLOBAL_TECH_METADATA,
    "rebase_base_year": REBASE_BASE_YEAR,
    "path_tree": PATH_TREE,
    "split_path_labels": SPLIT_PATH_LABELS,
    "node_ancestors": NODE_ANCESTORS,
    "scenario_material_totals": SCENARIO_MATERIAL_TOTALS,
    "cumulative_material_demand": CUMULATIVE_MATERIAL_DEMAND,
    "peak_demand_year": PEAK_DEMAND_YEAR,
    "select_variable_prefix": SELECT_VARIABLE_PREFIX,
    "map_technologies": MAP_TECHNOLOGIES,
    "unmapped_variables": UNMAPPED_VARIABLES,
})

DEMAND_BY_TECH = TREE_CTES + """,
t AS (
    SELECT path, category || '/' || specific AS tech, resource, coalesce(sum(demand), 0.0) AS demand
    FROM demand GROUP BY ALL
)
SELECT * FROM t
WHERE (path, resource) IN (SELECT path, resource FROM t GROUP BY ALL HAVING bool_or(demand <> 0))
  AND (path, tech) IN (SELECT path, tech FROM t GROUP BY ALL HAVING bool_or(demand <> 0))
"""

IMPACT_OVER_YEARS = TREE_CTES + """
SELECT * FROM impact_per_year
WHERE (path, indicator, resource) IN (
    SELECT path, indicator, resource FROM impact_per_year GROUP BY ALL HAVING bool_or(impact <> 0))
"""

IMPACT_BY_TECH = TREE_CTES + """,
t AS (
    SELECT path, indicator, category || '/' || specific AS tech, resource, coalesce(sum(impact), 0.0) AS impact
    FROM impacts GROUP BY ALL
)
SELECT * FROM t
WHERE (path, indicator, resource) IN (SELECT path, indicator, resource FROM t GROUP BY ALL HAVING bool_or(impact <> 0))
  AND (path, indicator, tech) IN (SELECT path, indicator, tech FROM t GROUP BY ALL HAVING bool_or(impact <> 0))
"""

ACTIVE_MATERIALS = TREE_CTES + """
SELECT path, resource FROM demand GROUP BY ALL HAVING coalesce(sum(demand), 0.0) > 0
"""

SCENARIO_SPREAD = TREE_CTES + """,
pruned AS (
    SELECT * FROM per_year
    WHERE (path, resource) IN (SELECT path, resource FROM per_year GROUP BY ALL HAVING bool_or(demand <> 0))
),
labelled AS (SELECT p.*, string_split(p.path, '/')[2:] AS s FROM pruned p),
tails AS (
    SELECT *, '/' || array_to_string(s[1:len(s) - 3], '/') AS location, s[len(s) - 2] AS model,
           s[len(s) - 1] AS scenario, s[len(s)] AS parameter
    FROM labelled WHERE len(s) > 3
)
SELECT location, model, parameter, year, resource, min(demand) AS min_demand, max(demand) AS max_demand,
       count(DISTINCT scenario) AS n_scenarios
FROM tails GROUP BY ALL
"""

RESOLVED_INPUTS = TREE_CTES + """
SELECT 'target' AS kind, leaf AS path, year, category, specific, NULL AS resource, NULL AS indicator,
       target AS value FROM leaf_targets
UNION ALL
SELECT 'intensity', leaf, year, category, specific, resource, NULL, intensity FROM resolved
UNION ALL
SELECT 'factor', leaf, year, NULL, NULL, resource, indicator, factor FROM resolved_f
"""

SLICE_RESULTS = TREE_CTES + """
SELECT i.path, i.year, i.indicator, i.category, i.specific, i.resource, d.demand, i.impact
FROM impacts i JOIN demand d USING (path, year, category, specific, resource)
"""

READ_STORED_CELLS = """
SELECT DISTINCT 'target' AS kind, node_path AS path, year, category, specific, NULL AS resource, NULL AS indicator,
       target AS value FROM sdf_targets
UNION
SELECT DISTINCT 'intensity', node_path, file_year, category, specific, resource, NULL, intensity FROM sdf_intensities
UNION
SELECT DISTINCT 'factor', node_path, file_year, NULL, NULL, resource, indicator, factor FROM sdf_indicators
"""

LOAD_STORED_TREE = TREE_CTES + """,
all_nodes AS (
    SELECT DISTINCT CASE WHEN k = 0 THEN '/' ELSE '/' || array_to_string(s[1:k], '/') END AS path
    FROM (SELECT s, unnest(range(0, len(s) + 1)) AS k FROM segs)
)
SELECT path,
       CASE WHEN path = '/' THEN NULL
            WHEN len(string_split(path, '/')) = 2 THEN '/'
            ELSE array_to_string(string_split(path, '/')[1:len(string_split(path, '/')) - 1], '/') END AS parent,
       CAST(CASE WHEN path = '/' THEN 0 ELSE len(string_split(path, '/')) - 1 END AS INTEGER) AS depth,
       path IN (SELECT node_path FROM sdf_targets) AS has_targets,
       path IN (SELECT path FROM leaves) AS is_leaf
FROM all_nodes
"""

CHECK_TARGET_TECHS = TREE_CTES + """
SELECT t.leaf AS path, t.category, t.specific, 'error' AS severity FROM targeted t
WHERE NOT EXISTS (SELECT 1 FROM inherited h WHERE h.leaf = t.leaf AND h.category = t.category
                  AND h.specific = t.specific AND h.v IS NOT NULL)
"""

CHECK_INDICATOR_NAMES = """
WITH root_set AS (SELECT DISTINCT indicator FROM sdf_indicators WHERE file_year = 0 AND node_path = '/'),
node_sets AS (SELECT DISTINCT node_path, indicator FROM sdf_indicators WHERE file_year = 0),
per_node AS (
    SELECT n.path,
           coalesce((SELECT list(r.indicator ORDER BY r.indicator) FROM root_set r
                     WHERE r.indicator NOT IN (SELECT indicator FROM node_sets x WHERE x.node_path = n.path)), [])
               AS missing,
           coalesce((SELECT list(x.indicator ORDER BY x.indicator) FROM node_sets x
                     WHERE x.node_path = n.path AND x.indicator NOT IN (SELECT indicator FROM root_set)), [])
               AS extra
    FROM (SELECT DISTINCT node_path AS path FROM node_sets) n
)
SELECT path, missing, extra, 'error' AS severity FROM per_node WHERE len(missing) > 0 OR len(extra) > 0
"""

CHECK_BASE_PRESENT = TREE_CTES + """
SELECT DISTINCT 'yearly_without_base' AS "check", 'error' AS severity, node_path AS path, 'intensities' AS detail
FROM sdf_intensities GROUP BY node_path HAVING bool_or(file_year <> 0) AND NOT bool_or(file_year = 0)
UNION
SELECT 'yearly_without_base', 'error', node_path, 'indicators'
FROM sdf_indicators GROUP BY node_path HAVING bool_or(file_year <> 0) AND NOT bool_or(file_year = 0)
UNION
SELECT 'leaf_missing_base', 'error', l.path, 'intensities' FROM leaves l
WHERE NOT EXISTS (SELECT 1 FROM closure c JOIN sdf_intensities i ON i.node_path = c.ancestor
                  WHERE c.leaf = l.path AND i.file_year = 0)
UNION
SELECT 'leaf_missing_base', 'error', l.path, 'indicators' FROM leaves l
WHERE NOT EXISTS (SELECT 1 FROM closure c JOIN sdf_indicators i ON i.node_path = c.ancestor
                  WHERE c.leaf = l.path AND i.file_year = 0)
"""

CHECK_UNITS = TREE_CTES + """,
cells AS (
    SELECT node_path AS path, category, 'material_unit' AS unit_kind, material_unit AS unit FROM sdf_intensities
    WHERE material_unit IS NOT NULL
    UNION ALL
    SELECT node_path, category, 'production_unit', production_unit FROM sdf_intensities
    WHERE production_unit IS NOT NULL
),
on_leaf AS (SELECT c.leaf AS path, x.category, x.unit_kind, x.unit FROM closure c JOIN cells x ON x.path = c.ancestor)
SELECT 'node' AS scope, 'warning' AS severity, path, category AS detail, unit_kind,
       list(DISTINCT unit ORDER BY unit) AS units
FROM cells GROUP BY ALL HAVING count(DISTINCT unit) > 1
UNION ALL
SELECT 'leaf', 'error', path, category, unit_kind, list(DISTINCT unit ORDER BY unit)
FROM on_leaf GROUP BY ALL HAVING count(DISTINCT unit) > 1
UNION ALL
SELECT 'all', 'error', '/', category, unit_kind, list(DISTINCT unit ORDER BY unit)
FROM on_leaf GROUP BY category, unit_kind HAVING count(DISTINCT unit) > 1
"""

MISMATCHED_RESOURCES = TREE_CTES + """,
diffs AS (
    SELECT l.path,
           coalesce((SELECT list(resource ORDER BY resource) FROM int_res i WHERE i.leaf = l.path
                     AND resource NOT IN (SELECT resource FROM fac_res f WHERE f.leaf = l.path)), []) AS only_intensities,
           coalesce((SELECT list(resource ORDER BY resource) FROM fac_res f WHERE f.leaf = l.path
                     AND resource NOT IN (SELECT resource FROM int_res i WHERE i.leaf = l.path)), []) AS only_factors
    FROM leaves l
)
SELECT only_intensities, only_factors, list(path ORDER BY path) AS paths, count(*) AS n_leaves
FROM diffs WHERE len(only_intensities) > 0 OR len(only_factors) > 0 GROUP BY ALL
"""

RESULT_CATALOG = TREE_CTES + """
SELECT (SELECT coalesce(list(DISTINCT indicator ORDER BY indicator), []) FROM impacts) AS indicators,
       (SELECT coalesce(list(DISTINCT year ORDER BY year), []) FROM demand) AS years,
       (SELECT count(DISTINCT leaf) FROM grid) AS n_paths,
       (SELECT count(*) FROM grid) AS n_results
"""

COMMON_ANCESTOR = TREE_CTES + """,
parts AS (SELECT path, CASE WHEN path = '/' THEN []::VARCHAR[] ELSE string_split(path, '/')[2:] END AS s FROM leaves),
bounds AS (SELECT min(s) AS lo, max(s) AS hi FROM parts),
n_common AS (
    SELECT coalesce(max(k), 0) AS n FROM bounds, range(1, len(lo) + 1) t(k)
    WHERE lo[1:k] = hi[1:k]
)
SELECT p.path, CASE WHEN n = 0 THEN '/' ELSE '/' || array_to_string(p.s[1:n], '/') END AS ancestor,
       array_to_string(p.s[n + 1:], '/') AS relative
FROM parts p, n_common
"""

INDICATOR_UNIT = """
SELECT indicator, coalesce(nullif(regexp_extract(indicator, '\\(([\\pL\\pN_]+)/kg\\)', 1), ''), indicator) AS unit
FROM (SELECT indicator FROM sdf_indicators UNION SELECT indicator FROM material_factors)
"""

BY_QUERY.update({
    "demand_by_tech": DEMAND_BY_TECH,
    "impact_over_years": IMPACT_OVER_YEARS,
    "impact_by_tech": IMPACT_BY_TECH,
    "active_materials": ACTIVE_MATERIALS,
    "scenario_spread": SCENARIO_SPREAD,
    "resolved_inputs": RESOLVED_INPUTS,
    "slice_results": SLICE_RESULTS,
    "read_stored_cells": READ_STORED_CELLS,
    "result_catalog": RESULT_CATALOG,
    "common_ancestor": COMMON_ANCESTOR,
    "indicator_unit": INDICATOR_UNIT,
})

NORMALISE_CTES = GEO_CTES + """,
entities AS (
    SELECT name, alpha_2, alpha_3, 0 AS src FROM countries
    UNION ALL
    SELECT member, alpha_2, alpha_3, 1 FROM country_sets WHERE kind = 'custom'
),
keys AS (
    SELECT lower(trim(name)) AS k, 0 AS p, src, coalesce(alpha_3, alpha_2) AS code FROM entities
    UNION ALL SELECT lower(trim(alpha_3)), 1, src, coalesce(alpha_3, alpha_2) FROM entities WHERE alpha_3 IS NOT NULL
    UNION ALL SELECT lower(trim(alpha_2)), 2, src, coalesce(alpha_3, alpha_2) FROM entities WHERE alpha_2 IS NOT NULL
),
best AS (SELECT k, arg_min(code, (p, src, code)) AS code FROM keys GROUP BY k),
normalised AS (
    SELECT r.region, coalesce(b.code, r.region) AS normalised
    FROM (SELECT DISTINCT region FROM iam_results WHERE region IS NOT NULL) r
    LEFT JOIN best b ON b.k = lower(trim(r.region))
)
"""

NORMALISE_REGION_NAMES = NORMALISE_CTES + "SELECT * FROM normalised"

UNKNOWN_LOCATIONS = NORMALISE_CTES + """
SELECT 'material_db' AS source, location AS value, 'error' AS severity, count(*) AS n_rows FROM material_db
WHERE location IN (SELECT location FROM locations WHERE path IS NULL) GROUP BY ALL
UNION ALL
SELECT 'iam_results', i.region, 'warning', count(*) FROM iam_results i JOIN normalised n USING (region)
WHERE n.normalised NOT IN (SELECT identifier FROM country_paths WHERE identifier_kind IN ('alpha_2', 'alpha_3'))
GROUP BY ALL
UNION ALL
SELECT 'capacity_results', CASE WHEN country = 'NM' THEN 'NA' ELSE country END, 'error', count(*)
FROM capacity_results
WHERE CASE WHEN country = 'NM' THEN 'NA' ELSE country END NOT IN (
    SELECT identifier FROM country_paths WHERE identifier_kind = 'alpha_2')
GROUP BY ALL
"""

TIAM_TARGETS = GEO_CTES + """,
tech_map AS (""" + BUILD_TECH_MAP + """),
codes AS (
    SELECT identifier AS region, min(path) AS country_path FROM country_paths
    WHERE identifier_kind IN ('alpha_2', 'alpha_3') GROUP BY identifier
),
rows AS (
    SELECT * FROM iam_results
    WHERE source_format = 'tiam' AND region IS NOT NULL AND scenario IS NOT NULL AND model IS NOT NULL
      AND starts_with(variable, 'Capacity|Electricity|')
),
mapped AS (
    SELECT r.*, m.category, m.specific,
           c.country_path || '/' || replace(model, '/', '-') || '/' || replace(scenario, '/', '-')
               || '/Capacity|Electricity' AS path,
           CASE r.unit WHEN 'EJ/yr' THEN 31709.792 WHEN 'GW' THEN 1000.0 ELSE 1.0 END AS scale
    FROM rows r
    JOIN tech_map m ON m.system = 'iam' AND m.variable = substr(r.variable, length('Capacity|Electricity|') + 1)
    JOIN codes c ON c.region = r.region
),
latest AS (
    SELECT * FROM mapped QUALIFY row_number() OVER (PARTITION BY path, variable ORDER BY submitted_at DESC, row_id DESC) = 1
),
narrow AS (SELECT path, category, specific, scale, coalesce(COLUMNS('^y[0-9]+$'), 0.0) FROM latest),
long AS (UNPIVOT narrow ON COLUMNS('^y[0-9]+$') INTO NAME name VALUE value)
SELECT path, category, specific, CAST(substr(name, 2) AS INTEGER) AS year, sum(value * scale) AS target
FROM long GROUP BY ALL
"""

BY_QUERY.update({
    "normalise_region_names": NORMALISE_REGION_NAMES,
    "unknown_locations": UNKNOWN_LOCATIONS,
})

TECH_IMPACT_INTENSITY = TREE_CTES + """
SELECT r.leaf AS path, r.year, r.category, r.specific, f.indicator,
       coalesce(sum(r.intensity * f.factor), 0.0) AS impact_per_unit
FROM resolved r JOIN resolved_f f ON f.leaf = r.leaf AND f.year = r.year AND f.resource = r.resource
GROUP BY ALL
"""

BY_QUERY["tech_impact_intensity"] = TECH_IMPACT_INTENSITY

STREAM_CAPACITY_TARGETS = """
WITH winners AS (
    SELECT * FROM capacity_results
    WHERE country IS NOT NULL AND scenario IS NOT NULL AND parameter IS NOT NULL AND variable IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, scenario, parameter, variable
                               ORDER BY submitted_at DESC, row_id DESC) = 1
)
SELECT country, scenario, parameter, variable, CAST(substr(name, 2) AS INTEGER) AS year, value, row_id
FROM (UNPIVOT (SELECT country, scenario, parameter, variable, row_id, COLUMNS('^y[0-9]+$') FROM winners)
      ON COLUMNS('^y[0-9]+$') INTO NAME name VALUE value)
WHERE value IS NOT NULL
"""

BY_QUERY["stream_capacity_targets"] = STREAM_CAPACITY_TARGETS

# Jobs that must reproduce a batch result exactly.
BY_QUERY["stream_leaf_demand"] = MATERIAL_DEMAND

GROUP_IMPACTS = TREE_CTES + """
SELECT split_part(path, '/', 2) AS "group", indicator, year, resource, coalesce(sum(impact), 0.0) AS impact
FROM impacts GROUP BY ALL
"""

BY_QUERY["group_impacts"] = GROUP_IMPACTS

WORLD_TOTAL_CHECK = NORMALISE_CTES + """,
latest AS (
    SELECT i.* REPLACE (n.normalised AS region) FROM iam_results i JOIN normalised n USING (region) WHERE model IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model, scenario, n.normalised, variable ORDER BY submitted_at DESC, row_id DESC) = 1
),
cells AS (
    UNPIVOT (SELECT model, scenario, region, variable, unit, COLUMNS('^y[0-9]+$') FROM latest)
    ON COLUMNS('^y[0-9]+$') INTO NAME name VALUE value
)
SELECT w.model, w.scenario, w.variable, CAST(substr(w.name, 2) AS INTEGER) AS year, w.unit,
       max(w.value) AS world_value, sum(c.value) AS country_sum, count(*) AS n_countries,
       max(w.value) - sum(c.value) AS difference
FROM cells w JOIN cells c USING (model, scenario, variable, name, unit)
WHERE w.region = 'World' AND c.region IN (SELECT alpha_3 FROM countries)
GROUP BY ALL
"""

BY_QUERY["world_total_check"] = WORLD_TOTAL_CHECK
