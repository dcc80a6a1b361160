"""Shared fragments of the reference SQL that states what each analysis returns.

The reference SQL is plain ANSI-style SQL (run by the tests on DuckDB over
views named after the extracts).  It is written for clarity, not speed: it is
the specification the Spark plans are checked against.
"""

# A sale line: quantity and amount both positive.
SALE = "(sls_qty > 0 AND ext_sls_amt > 0)"

# The class of a line from the signs of quantity and amount; null when unclassified.
LINE_CLASS = """(CASE
    WHEN sls_qty = 0 OR ext_sls_amt = 0 THEN 'void'
    WHEN sls_qty > 0 AND ext_sls_amt > 0 THEN 'sale'
    WHEN sls_qty < 0 AND ext_sls_amt < 0 THEN 'return_restocked'
    WHEN sls_qty > 0 AND ext_sls_amt < 0 THEN 'return_discarded'
    WHEN sls_qty < 0 AND ext_sls_amt > 0 THEN 'anomaly' END)"""


def sale_date(raw: str = "sls_dte_nbr") -> str:
    """The yyyyMMdd number as a date; only eight-digit values can be dates."""
    return (f"(CASE WHEN {raw} BETWEEN 10000000 AND 99999999 "
            f"THEN CAST(try_strptime(CAST({raw} AS VARCHAR), '%Y%m%d') AS DATE) END)")


SALE_DATE = sale_date()

# Products whose chain reaches a category.
CATEGORIES_CTE = """categories AS (
    SELECT pm.prod_nbr, c.cat_cd, c.cat_desc
    FROM prod_master pm
    JOIN prod_seg s ON pm.segment_cd = s.seg_cd
    JOIN prod_sub_cat sc ON s.sub_cat_cd = sc.sub_cat_cd
    JOIN prod_cat c ON sc.cat_cd = c.cat_cd)"""

# The same with one row per product: its lowest category code.
CATEGORY_OF_PRODUCT_CTE = f"""{CATEGORIES_CTE},
category_of_product AS (SELECT prod_nbr, MIN(cat_cd) AS cat_cd FROM categories GROUP BY prod_nbr)"""

# Sale lines with sale_date, gross and month.
SALES_CTE = f"""sales AS (
    SELECT phrmcy_nbr, prod_nbr, sls_dte_nbr, sls_qty, ext_sls_amt, rcvd_ts,
           {SALE_DATE} AS sale_date,
           CAST(ext_sls_amt * sls_qty AS DECIMAL(29,2)) AS gross,
           strftime({SALE_DATE}, '%b') AS month
    FROM pos_trans WHERE {SALE})"""

# Gross per store number and month name.
STORE_MONTHS_CTE = f"""{SALES_CTE},
store_months AS (
    SELECT phrmcy_nbr AS store_id, month, CAST(SUM(gross) AS DECIMAL(38,2)) AS gross
    FROM sales WHERE month IS NOT NULL GROUP BY phrmcy_nbr, month)"""

# Mean store-month gross per store name; state and ZIP from its lowest store number.
STORE_AVGS_CTE = f"""{STORE_MONTHS_CTE},
store_avgs AS (
    SELECT CAST(SUM(sm.gross) AS DOUBLE) / COUNT(*) AS avg_sales,
           m.phrmcy_nam AS store_name,
           arg_min({{'s': m.st_cd, 'z': m.zip_3_cd}}, m.phrmcy_nbr).s AS state,
           arg_min({{'s': m.st_cd, 'z': m.zip_3_cd}}, m.phrmcy_nbr).z AS zip3
    FROM store_months sm JOIN phrmcy_master m ON sm.store_id = m.phrmcy_nbr
    GROUP BY m.phrmcy_nam)"""

# Store-name averages joined to the store density of their ZIP prefix.
DENSITIES_CTE = f"""{STORE_AVGS_CTE},
zip_counts AS (SELECT zip_3_cd, COUNT(*) AS density FROM phrmcy_master GROUP BY zip_3_cd),
densities AS (
    SELECT a.avg_sales, a.store_name, a.zip3, a.state, z.density
    FROM store_avgs a JOIN zip_counts z ON a.zip3 = z.zip_3_cd)"""
