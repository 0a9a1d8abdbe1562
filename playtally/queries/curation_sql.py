"""DuckDB reference SQL for the typed and curated sales tables."""

from playtally.queries.inputs_sql import ALL_COLUMNS, curated, select_with_doubles, over
from playtally.schema import MEASURES

TYPE_SALES_COLUMNS = over(f"SELECT {select_with_doubles(*MEASURES)} FROM typed")

CURATE_SALES_TABLE = curated()

CURATE_COMPLETE_ROWS = curated(condition="COLUMNS(*) IS NOT NULL")

DEDUPLICATE_RELEASES = over(f"""
SELECT {select_with_doubles(*MEASURES)} FROM (
    SELECT *, if(name IS NULL OR platform IS NULL, 1, count(*) OVER (PARTITION BY name, platform)) AS row_count
    FROM sales
    QUALIFY name IS NULL OR platform IS NULL
         OR row_number() OVER (PARTITION BY name, platform ORDER BY global_sales DESC, {ALL_COLUMNS}) = 1
)
""")

RERANK_WITH_SHIFT = over("""
SELECT place AS rank, rank AS supplied_rank, name, platform, global_sales::DOUBLE AS global_sales,
       placed.rank - place AS places_gained
FROM (SELECT *, row_number() OVER (ORDER BY global_sales DESC, rank, name, platform) AS place FROM sales) placed
""")

REPAIR_MISSING_VALUES = over("""
WITH usual AS (
    SELECT name, year AS usual_year FROM sales WHERE year IS NOT NULL GROUP BY name, year
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, year) = 1
), gaps AS (
    SELECT *, [na_sales, eu_sales, jp_sales, other_sales] AS regions,
           CASE WHEN list_count(regions) = 3 AND global_sales >= list_sum(regions)
                THEN global_sales - list_sum(regions) END AS rest
    FROM typed
)
SELECT name, platform, coalesce(make_date(year(gaps.year), 1, 1), usual_year) AS year,
       coalesce(na_sales, rest)::DOUBLE AS na_sales, coalesce(eu_sales, rest)::DOUBLE AS eu_sales,
       coalesce(jp_sales, rest)::DOUBLE AS jp_sales, coalesce(other_sales, rest)::DOUBLE AS other_sales,
       gaps.year IS NULL AND usual_year IS NOT NULL AS year_filled, rest IS NOT NULL AS region_filled
FROM gaps LEFT JOIN usual USING (name)
""")
