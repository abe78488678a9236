-- DuckDB statement of the point-of-sale load: the raw files cleaned and typed,
-- the domain, key and parent rules, and the tables a full reload publishes.
-- Query bodies in this folder select from these named steps.
WITH
sc AS (SELECT row_number() OVER () AS _rn, nullif(rtrim(ID, chr(13)), '') AS ID, nullif(rtrim(FN, chr(13)), '') AS FN, nullif(rtrim(LN, chr(13)), '') AS LN, nullif(rtrim(CT, chr(13)), '') AS CT, nullif(rtrim(ST, chr(13)), '') AS ST, nullif(rtrim(ZP, chr(13)), '') AS ZP, nullif(rtrim(S1, chr(13)), '') AS S1, nullif(rtrim(S2, chr(13)), '') AS S2, nullif(rtrim(EM, chr(13)), '') AS EM, nullif(rtrim(BD, chr(13)), '') AS BD FROM raw_customers),
sp AS (SELECT row_number() OVER () AS _rn, nullif(rtrim(ID, chr(13)), '') AS ID, nullif(rtrim(Name, chr(13)), '') AS Name, nullif(rtrim(Price, chr(13)), '') AS Price, nullif(rtrim(QOH, chr(13)), '') AS QOH FROM raw_products),
so AS (SELECT row_number() OVER () AS _rn, nullif(rtrim(OID, chr(13)), '') AS OID, nullif(rtrim(CID, chr(13)), '') AS CID, nullif(rtrim(Ordered, chr(13)), '') AS Ordered, nullif(rtrim(Shipped, chr(13)), '') AS Shipped FROM raw_orders),
sl AS (SELECT row_number() OVER () AS _rn, nullif(rtrim(OID, chr(13)), '') AS OID, nullif(rtrim(PID, chr(13)), '') AS PID FROM raw_orderlines),
max_ids AS (SELECT
    coalesce((SELECT max((CASE WHEN regexp_full_match(ID, '[0-9]+') THEN TRY_CAST(ID AS BIGINT) END)) FROM sc), 0) AS cust,
    coalesce((SELECT max((CASE WHEN regexp_full_match(ID, '[0-9]+') THEN TRY_CAST(ID AS BIGINT) END)) FROM sp), 0) AS prod,
    coalesce((SELECT max((CASE WHEN regexp_full_match(OID, '[0-9]+') THEN TRY_CAST(OID AS BIGINT) END)) FROM so), 0) AS ord),
lc AS (SELECT _rn, ID AS raw_key,
    CASE WHEN ID IS NULL THEN (SELECT cust FROM max_ids) + row_number() OVER (PARTITION BY ID IS NULL ORDER BY _rn)
         ELSE (CASE WHEN regexp_full_match(ID, '[0-9]+') THEN TRY_CAST(ID AS BIGINT) END) END AS id,
    FN AS firstName, LN AS lastName, EM AS email, S1 AS address1, S2 AS address2,
    CAST(NULL AS VARCHAR) AS phone, (CASE WHEN BD IN ('0000-00-00', '00/00/0000') THEN NULL WHEN regexp_full_match(BD, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN (CASE WHEN CAST(split_part(BD, '-', 1) AS INTEGER) >= 1 AND CAST(split_part(BD, '-', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(BD, '-', 3) AS INTEGER) >= 1 AND CAST(split_part(BD, '-', 3) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(BD, '-', 1) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(BD, '-', 2) AS INTEGER))), 1))) THEN make_date(CAST(split_part(BD, '-', 1) AS INTEGER), CAST(split_part(BD, '-', 2) AS INTEGER), CAST(split_part(BD, '-', 3) AS INTEGER)) END) WHEN regexp_full_match(BD, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN (CASE WHEN CAST(split_part(BD, '/', 3) AS INTEGER) >= 1 AND CAST(split_part(BD, '/', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(BD, '/', 2) AS INTEGER) >= 1 AND CAST(split_part(BD, '/', 2) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(BD, '/', 3) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(BD, '/', 1) AS INTEGER))), 1))) THEN make_date(CAST(split_part(BD, '/', 3) AS INTEGER), CAST(split_part(BD, '/', 1) AS INTEGER), CAST(split_part(BD, '/', 2) AS INTEGER)) END) WHEN regexp_full_match(BD, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN (CASE WHEN CAST(split_part(BD, '-', 3) AS INTEGER) >= 1 AND CAST(split_part(BD, '-', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(BD, '-', 2) AS INTEGER) >= 1 AND CAST(split_part(BD, '-', 2) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(BD, '-', 3) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(BD, '-', 1) AS INTEGER))), 1))) THEN make_date(CAST(split_part(BD, '-', 3) AS INTEGER), CAST(split_part(BD, '-', 1) AS INTEGER), CAST(split_part(BD, '-', 2) AS INTEGER)) END) END) AS birthdate, (CASE WHEN regexp_full_match(ZP, '[0-9]{1,5}') THEN CAST(ZP AS INTEGER) END) AS zip,
    ZP AS zip_text, CT AS city, ST AS state FROM sc),
lp AS (SELECT _rn, ID AS raw_key,
    CASE WHEN ID IS NULL THEN (SELECT prod FROM max_ids) + row_number() OVER (PARTITION BY ID IS NULL ORDER BY _rn)
         ELSE (CASE WHEN regexp_full_match(ID, '[0-9]+') THEN TRY_CAST(ID AS BIGINT) END) END AS id,
    Name AS name, (CASE WHEN regexp_full_match(trim(replace(replace(Price, '$', ''), ',', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND round(TRY_CAST(trim(replace(replace(Price, '$', ''), ',', '')) AS DECIMAL(38,18)), 2) BETWEEN -9999.99 AND 9999.99 THEN CAST(round(TRY_CAST(trim(replace(replace(Price, '$', ''), ',', '')) AS DECIMAL(38,18)), 2) AS DECIMAL(6,2)) END) AS currentPrice, (CASE WHEN regexp_full_match(QOH, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(QOH) AS INTEGER) END) AS availableQuantity,
    Price AS price_text, QOH AS qoh_text FROM sp),
lo AS (SELECT _rn, OID AS raw_key,
    CASE WHEN OID IS NULL THEN (SELECT ord FROM max_ids) + row_number() OVER (PARTITION BY OID IS NULL ORDER BY _rn)
         ELSE (CASE WHEN regexp_full_match(OID, '[0-9]+') THEN TRY_CAST(OID AS BIGINT) END) END AS id,
    (CASE WHEN Ordered IN ('0000-00-00', '00/00/0000') THEN NULL WHEN regexp_full_match(Ordered, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN (CASE WHEN CAST(split_part(Ordered, '-', 1) AS INTEGER) >= 1 AND CAST(split_part(Ordered, '-', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(Ordered, '-', 3) AS INTEGER) >= 1 AND CAST(split_part(Ordered, '-', 3) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(Ordered, '-', 1) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(Ordered, '-', 2) AS INTEGER))), 1))) THEN make_date(CAST(split_part(Ordered, '-', 1) AS INTEGER), CAST(split_part(Ordered, '-', 2) AS INTEGER), CAST(split_part(Ordered, '-', 3) AS INTEGER)) END) WHEN regexp_full_match(Ordered, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN (CASE WHEN CAST(split_part(Ordered, '/', 3) AS INTEGER) >= 1 AND CAST(split_part(Ordered, '/', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(Ordered, '/', 2) AS INTEGER) >= 1 AND CAST(split_part(Ordered, '/', 2) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(Ordered, '/', 3) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(Ordered, '/', 1) AS INTEGER))), 1))) THEN make_date(CAST(split_part(Ordered, '/', 3) AS INTEGER), CAST(split_part(Ordered, '/', 1) AS INTEGER), CAST(split_part(Ordered, '/', 2) AS INTEGER)) END) WHEN regexp_full_match(Ordered, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN (CASE WHEN CAST(split_part(Ordered, '-', 3) AS INTEGER) >= 1 AND CAST(split_part(Ordered, '-', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(Ordered, '-', 2) AS INTEGER) >= 1 AND CAST(split_part(Ordered, '-', 2) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(Ordered, '-', 3) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(Ordered, '-', 1) AS INTEGER))), 1))) THEN make_date(CAST(split_part(Ordered, '-', 3) AS INTEGER), CAST(split_part(Ordered, '-', 1) AS INTEGER), CAST(split_part(Ordered, '-', 2) AS INTEGER)) END) END) AS datePlaced, (CASE WHEN Shipped IN ('0000-00-00', '00/00/0000') THEN NULL WHEN regexp_full_match(Shipped, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN (CASE WHEN CAST(split_part(Shipped, '-', 1) AS INTEGER) >= 1 AND CAST(split_part(Shipped, '-', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(Shipped, '-', 3) AS INTEGER) >= 1 AND CAST(split_part(Shipped, '-', 3) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(Shipped, '-', 1) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(Shipped, '-', 2) AS INTEGER))), 1))) THEN make_date(CAST(split_part(Shipped, '-', 1) AS INTEGER), CAST(split_part(Shipped, '-', 2) AS INTEGER), CAST(split_part(Shipped, '-', 3) AS INTEGER)) END) WHEN regexp_full_match(Shipped, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN (CASE WHEN CAST(split_part(Shipped, '/', 3) AS INTEGER) >= 1 AND CAST(split_part(Shipped, '/', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(Shipped, '/', 2) AS INTEGER) >= 1 AND CAST(split_part(Shipped, '/', 2) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(Shipped, '/', 3) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(Shipped, '/', 1) AS INTEGER))), 1))) THEN make_date(CAST(split_part(Shipped, '/', 3) AS INTEGER), CAST(split_part(Shipped, '/', 1) AS INTEGER), CAST(split_part(Shipped, '/', 2) AS INTEGER)) END) WHEN regexp_full_match(Shipped, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN (CASE WHEN CAST(split_part(Shipped, '-', 3) AS INTEGER) >= 1 AND CAST(split_part(Shipped, '-', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(split_part(Shipped, '-', 2) AS INTEGER) >= 1 AND CAST(split_part(Shipped, '-', 2) AS INTEGER) <= day(last_day(make_date(greatest(CAST(split_part(Shipped, '-', 3) AS INTEGER), 1), greatest(1, least(12, CAST(split_part(Shipped, '-', 1) AS INTEGER))), 1))) THEN make_date(CAST(split_part(Shipped, '-', 3) AS INTEGER), CAST(split_part(Shipped, '-', 1) AS INTEGER), CAST(split_part(Shipped, '-', 2) AS INTEGER)) END) END) AS dateShipped,
    (CASE WHEN regexp_full_match(CID, '[0-9]+') THEN TRY_CAST(CID AS BIGINT) END) AS customer_id, CID AS cid_text FROM so),
ll_raw AS (SELECT OID AS raw_key, PID AS pid_text, (CASE WHEN regexp_full_match(OID, '[0-9]+') THEN TRY_CAST(OID AS BIGINT) END) AS order_id, (CASE WHEN regexp_full_match(PID, '[0-9]+') THEN TRY_CAST(PID AS BIGINT) END) AS product_id FROM sl),
ll AS (SELECT order_id, product_id, CAST(count(*) AS INTEGER) AS quantity FROM ll_raw
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id),
lcity AS (SELECT DISTINCT zip, city, state FROM lc WHERE zip IS NOT NULL),
-- Domain rules, one row per broken rule.
dom AS (
    SELECT 'customer' AS table_name, r.rule, raw_key FROM lc, LATERAL (SELECT unnest([
        CASE WHEN raw_key IS NOT NULL AND id IS NULL THEN 'id_invalid' END,
        CASE WHEN length(firstName) > 32 THEN 'first_name_too_long' END,
        CASE WHEN length(lastName) > 30 THEN 'last_name_too_long' END,
        CASE WHEN length(email) > 128 THEN 'email_too_long' END,
        CASE WHEN length(address1) > 100 THEN 'address1_too_long' END,
        CASE WHEN length(address2) > 50 THEN 'address2_too_long' END,
        CASE WHEN zip_text IS NOT NULL AND zip IS NULL THEN 'zip_invalid' END,
        CASE WHEN zip IS NOT NULL AND length(city) > 32 THEN 'city_too_long' END,
        CASE WHEN zip IS NOT NULL AND length(state) > 4 THEN 'state_too_long' END]) AS rule) r
    WHERE r.rule IS NOT NULL
    UNION ALL
    SELECT 'product', r.rule, raw_key FROM lp, LATERAL (SELECT unnest([
        CASE WHEN raw_key IS NOT NULL AND id IS NULL THEN 'id_invalid' END,
        CASE WHEN length(name) > 128 THEN 'name_too_long' END,
        CASE WHEN price_text IS NOT NULL AND currentPrice IS NULL THEN 'price_invalid' END,
        CASE WHEN qoh_text IS NOT NULL AND availableQuantity IS NULL THEN 'quantity_invalid' END]) AS rule) r
    WHERE r.rule IS NOT NULL
    UNION ALL
    SELECT 'order', r.rule, raw_key FROM lo, LATERAL (SELECT unnest([
        CASE WHEN raw_key IS NOT NULL AND id IS NULL THEN 'id_invalid' END,
        CASE WHEN cid_text IS NOT NULL AND customer_id IS NULL THEN 'customer_id_invalid' END]) AS rule) r
    WHERE r.rule IS NOT NULL
    UNION ALL
    SELECT 'orderline', r.rule, raw_key FROM ll_raw, LATERAL (SELECT unnest([
        CASE WHEN raw_key IS NOT NULL AND order_id IS NULL THEN 'order_id_invalid' END,
        CASE WHEN pid_text IS NOT NULL AND product_id IS NULL THEN 'product_id_invalid' END]) AS rule) r
    WHERE r.rule IS NOT NULL),
-- Step 1: rows breaking a rule.
lc_bad AS (SELECT * FROM lc WHERE (raw_key IS NOT NULL AND id IS NULL) OR length(firstName) > 32
    OR length(lastName) > 30 OR length(email) > 128 OR length(address1) > 100
    OR length(address2) > 50 OR (zip_text IS NOT NULL AND zip IS NULL)),
lp_bad AS (SELECT * FROM lp WHERE (raw_key IS NOT NULL AND id IS NULL) OR length(name) > 128
    OR (price_text IS NOT NULL AND currentPrice IS NULL)
    OR (qoh_text IS NOT NULL AND availableQuantity IS NULL)),
lo_bad AS (SELECT * FROM lo WHERE (raw_key IS NOT NULL AND id IS NULL)
    OR (cid_text IS NOT NULL AND customer_id IS NULL)),
city_bad AS (SELECT * FROM lcity WHERE length(city) > 32 OR length(state) > 4),
-- Step 2: identical rows once, then repeated and NULL keys.
c_good AS (SELECT DISTINCT id, firstName, lastName, email, address1, address2, phone, birthdate, zip
    FROM lc WHERE _rn NOT IN (SELECT _rn FROM lc_bad)),
p_good AS (SELECT DISTINCT id, name, currentPrice, availableQuantity FROM lp WHERE _rn NOT IN (SELECT _rn FROM lp_bad)),
o_good AS (SELECT DISTINCT id, datePlaced, dateShipped, customer_id FROM lo WHERE _rn NOT IN (SELECT _rn FROM lo_bad)),
city_good AS (SELECT * FROM lcity EXCEPT SELECT * FROM city_bad),
c_dup AS (SELECT id FROM c_good WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
p_dup AS (SELECT id FROM p_good WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
o_dup AS (SELECT id FROM o_good WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
city_dup AS (SELECT zip FROM city_good GROUP BY zip HAVING count(*) > 1),
city AS (SELECT * FROM city_good WHERE zip NOT IN (SELECT zip FROM city_dup)),
c_s2 AS (SELECT * FROM c_good WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM c_dup)),
product AS (SELECT * FROM p_good WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM p_dup)),
o_s2 AS (SELECT * FROM o_good WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM o_dup)),
-- Step 3: parents first.
customer AS (SELECT * FROM c_s2 WHERE zip IS NULL OR zip IN (SELECT zip FROM city)),
p_order AS (SELECT * FROM o_s2 WHERE customer_id IS NULL OR customer_id IN (SELECT id FROM customer)),
orderline AS (SELECT * FROM ll WHERE order_id IN (SELECT id FROM p_order) AND product_id IN (SELECT id FROM product)),
quarantine AS (
    SELECT 'city' AS table_name, CAST(zip AS VARCHAR) AS key_text, 'city_too_long' AS rule, count(*) AS rows
        FROM city_bad WHERE length(city) > 32 GROUP BY zip
    UNION ALL SELECT 'city', CAST(zip AS VARCHAR), 'state_too_long', count(*) FROM city_bad WHERE length(state) > 4 GROUP BY zip
    UNION ALL SELECT 'city', CAST(zip AS VARCHAR), 'duplicate_key', count(*) FROM city_good WHERE zip IN (SELECT zip FROM city_dup) GROUP BY zip
    UNION ALL SELECT table_name, key_text, rule, count(DISTINCT row) FROM (
        SELECT 'customer' AS table_name, d.raw_key AS key_text, d.rule,
               (c.id, c.firstName, c.lastName, c.email, c.address1, c.address2, c.phone, c.birthdate, c.zip) AS row
        FROM (SELECT _rn, raw_key, unnest([
            CASE WHEN raw_key IS NOT NULL AND id IS NULL THEN 'id_invalid' END,
            CASE WHEN length(firstName) > 32 THEN 'first_name_too_long' END,
            CASE WHEN length(lastName) > 30 THEN 'last_name_too_long' END,
            CASE WHEN length(email) > 128 THEN 'email_too_long' END,
            CASE WHEN length(address1) > 100 THEN 'address1_too_long' END,
            CASE WHEN length(address2) > 50 THEN 'address2_too_long' END,
            CASE WHEN zip_text IS NOT NULL AND zip IS NULL THEN 'zip_invalid' END]) AS rule FROM lc_bad) d
        JOIN lc c ON c._rn = d._rn WHERE d.rule IS NOT NULL
        UNION ALL
        SELECT 'product', d.raw_key, d.rule, (p.id, p.name, p.currentPrice, p.availableQuantity, NULL, NULL, NULL, NULL, NULL)
        FROM (SELECT _rn, raw_key, unnest([
            CASE WHEN raw_key IS NOT NULL AND id IS NULL THEN 'id_invalid' END,
            CASE WHEN length(name) > 128 THEN 'name_too_long' END,
            CASE WHEN price_text IS NOT NULL AND currentPrice IS NULL THEN 'price_invalid' END,
            CASE WHEN qoh_text IS NOT NULL AND availableQuantity IS NULL THEN 'quantity_invalid' END]) AS rule FROM lp_bad) d
        JOIN lp p ON p._rn = d._rn WHERE d.rule IS NOT NULL
        UNION ALL
        SELECT 'order', d.raw_key, d.rule, (o.id, o.datePlaced, o.dateShipped, o.customer_id, NULL, NULL, NULL, NULL, NULL)
        FROM (SELECT _rn, raw_key, unnest([
            CASE WHEN raw_key IS NOT NULL AND id IS NULL THEN 'id_invalid' END,
            CASE WHEN cid_text IS NOT NULL AND customer_id IS NULL THEN 'customer_id_invalid' END]) AS rule FROM lo_bad) d
        JOIN lo o ON o._rn = d._rn WHERE d.rule IS NOT NULL) s1 GROUP BY table_name, key_text, rule
    UNION ALL SELECT 'customer', CAST(id AS VARCHAR), 'duplicate_key', count(*) FROM c_good WHERE id IN (SELECT id FROM c_dup) GROUP BY id
    UNION ALL SELECT 'customer', NULL, 'null_key', count(*) FROM c_good WHERE id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'product', CAST(id AS VARCHAR), 'duplicate_key', count(*) FROM p_good WHERE id IN (SELECT id FROM p_dup) GROUP BY id
    UNION ALL SELECT 'product', NULL, 'null_key', count(*) FROM p_good WHERE id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'order', CAST(id AS VARCHAR), 'duplicate_key', count(*) FROM o_good WHERE id IN (SELECT id FROM o_dup) GROUP BY id
    UNION ALL SELECT 'order', NULL, 'null_key', count(*) FROM o_good WHERE id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'customer', CAST(id AS VARCHAR), 'missing_parent', 1 FROM c_s2 WHERE zip IS NOT NULL AND zip NOT IN (SELECT zip FROM city)
    UNION ALL SELECT 'order', CAST(id AS VARCHAR), 'missing_parent', 1 FROM o_s2 WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customer)
    UNION ALL SELECT 'orderline', CAST(order_id AS VARCHAR) || '/' || CAST(product_id AS VARCHAR), 'missing_parent', 1
        FROM ll WHERE order_id NOT IN (SELECT id FROM p_order) OR product_id NOT IN (SELECT id FROM product)),
-- Sales figures per order at current prices.
line_values AS (SELECT l.*, p.currentPrice, p.currentPrice * l.quantity AS value
    FROM orderline l LEFT JOIN product p ON p.id = l.product_id),
order_figs AS (SELECT o.id AS order_id, o.customer_id, o.datePlaced, o.dateShipped,
    CAST(count(l.order_id) AS INTEGER) AS lines, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
    sum(l.value) AS revenue
    FROM p_order o LEFT JOIN line_values l ON l.order_id = o.id GROUP BY ALL)
