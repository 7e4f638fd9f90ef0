"""The models and reports written as DuckDB SQL, for comparison tests.

Each constant is a standalone query over the landing tables registered as
views under their own names (``raw_orders``, ``raw_products``,
``raw_customers``, ...).  Silver and gold models are inlined as common table
expressions.  They restate what each Spark job computes in another engine's
SQL; exact sums use six-place decimals and money is rounded on the value
times 100, as in the Spark code.
"""

from __future__ import annotations

# Unicode White_Space characters (tab to carriage return, space, next line,
# no-break spaces, the U+2000 block spaces, separators, ideographic space).
_WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# Characters after which a word starts in title case.
_BREAKS = r"\[\]{}()/|\\<>!?@" + '"' + r"^#$&~_,.:;*%+\-"
_INT_TEXT = r"[+-]?[0-9]+"
_NUM_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _title(x: str) -> str:
    d = _WS + _BREAKS
    pieces = f"regexp_extract_all({_trim(x)}, '[^{d}]*[{d}]|[^{d}]+')"
    return (f"case when {x} is not null then array_to_string(list_transform({pieces}, "
            f"lambda p: upper(substr(p, 1, 1)) || lower(substr(p, 2))), '') end")


def _utc_date(x: str) -> str:
    return f"cast(timezone('UTC', {x}) as date)"


def _xsum(x: str) -> str:
    return f"cast(sum(cast({x} as decimal(28,6))) as double)"


def _r2(x: str) -> str:
    return f"(round(({x}) * 100) / 100)"


def _xmean(x: str) -> str:
    return f"({_xsum(x)} / nullif(count({x}), 0))"


def _int_field(e: str, name: str) -> str:
    t = f"json_type({e}, '$.{name}')"
    s = f"json_extract_string({e}, '$.{name}')"
    return (f"case when {t} in ('BIGINT', 'UBIGINT') then try_cast({s} as bigint) "
            f"when {t} = 'VARCHAR' and regexp_full_match({s}, '{_INT_TEXT}') then try_cast({s} as bigint) end")


def _bad_int(e: str, name: str) -> str:
    t = f"json_type({e}, '$.{name}')"
    s = f"json_extract_string({e}, '$.{name}')"
    return (f"coalesce({t} not in ('NULL', 'OBJECT', 'ARRAY', 'BIGINT', 'UBIGINT') "
            f"and not ({t} = 'VARCHAR' and regexp_full_match({s}, '{_INT_TEXT}')), false)")


def _num_field(e: str, name: str) -> str:
    t = f"json_type({e}, '$.{name}')"
    s = f"json_extract_string({e}, '$.{name}')"
    return (f"case when {t} in ('BIGINT', 'UBIGINT', 'DOUBLE') then cast({s} as double) "
            f"when {t} = 'VARCHAR' and regexp_full_match({s}, '{_NUM_TEXT}') then cast({s} as double) end")


def _item_array(x: str) -> str:
    inner = f"({x}::json ->> '$')"
    return (f"case when json_valid({x}) then case "
            f"when json_type({x}::json) = 'ARRAY' then {x}::json "
            f"when json_type({x}::json) = 'VARCHAR' then case when json_valid({inner}) then case "
            f"when json_type({inner}::json) = 'ARRAY' then {inner}::json end end end end")


STG_ORDERS = f"""
select order_id, user_id, {_utc_date('"date"')} as order_date,
       lower({_trim('status')}) as status, products, current_timestamp as dbt_loaded_at
from raw_orders
where order_id is not null and user_id is not null
"""

STG_PRODUCTS = f"""
select product_id, {_trim('title')} as title, lower({_trim('category')}) as category,
       {_trim('description')} as description, image as image_url,
       case when isfinite(price) then price end as price, current_timestamp as dbt_loaded_at
from (
    select *, row_number() over (
        partition by product_id
        order by run_date desc, title nulls last, category nulls last, description nulls last,
                 image nulls last, price nulls last) as rn
    from raw_products where product_id is not null
) where rn = 1
"""

STG_CUSTOMERS = f"""
select customer_id, first_name, last_name, first_name || ' ' || last_name as full_name,
       email, phone, gender, date_of_birth, city, country, registered_at, dbt_loaded_at
from (
    select customer_id, {_title('first_name')} as first_name, {_title('last_name')} as last_name,
           lower({_trim('email')}) as email, {_trim('phone')} as phone, lower({_trim('gender')}) as gender,
           {_utc_date('date_of_birth')} as date_of_birth, {_title('city')} as city,
           {_title('country')} as country, registered_at, current_timestamp as dbt_loaded_at
    from (
        select *, row_number() over (
            partition by customer_id
            order by registered_at desc nulls last, run_date desc, first_name nulls last,
                     last_name nulls last, email nulls last, phone nulls last, gender nulls last,
                     date_of_birth nulls last, city nulls last, country nulls last) as rn
        from raw_customers where customer_id is not null and email is not null
    ) where rn = 1
)
"""

CART_ELEMENTS = f"""
select order_id, user_id, order_date, status, e as element,
       {_bad_int('e', 'id')} or {_bad_int('e', 'quantity')} as bad,
       {_int_field('e', 'id')} as product_id, {_int_field('e', 'quantity')} as quantity,
       {_num_field('e', 'price')} as unit_price, {_num_field('e', 'discountPercentage')} as discount_pct,
       {_num_field('e', 'total')} as line_total
from (
    select o.*, unnest(from_json(arr, '["json"]')) as e
    from (select *, {_item_array('products')} as arr from stg_orders) o
    where arr is not null
)
"""

INT_ORDER_ITEMS = f"""
select l.order_id, l.user_id, l.order_date, l.status, l.product_id, p.title as product_title,
       p.category as product_category, l.quantity, l.unit_price, l.discount_pct, l.line_total,
       {_r2('l.unit_price * l.quantity * (1 - coalesce(l.discount_pct, 0) / 100)')} as discounted_line_total
from cart_elements l left join stg_products p on l.product_id = p.product_id
where not l.bad
"""

QUARANTINE_BAD_CART_ITEMS = f"""
select order_id, 'bad_integer' as reason, element::varchar as element from cart_elements where bad
union all
select order_id, 'not_array' as reason, null::varchar as element
from stg_orders
where products is not null
  and coalesce(case when json_valid(products) then json_type(products::json) end, '') <> 'NULL'
  and ({_item_array('products')}) is null
"""

DIM_CUSTOMERS = """
select c.customer_id, c.first_name, c.last_name, c.full_name, c.email, c.phone, c.gender,
       c.date_of_birth, cast(year(current_date) - year(c.date_of_birth) as bigint) as age_years,
       c.city, c.country, c.registered_at,
       cast(current_date - cast(timezone('UTC', c.registered_at) as date) as bigint) as days_since_registration,
       cast(coalesce(s.total_orders, 0) as bigint) as total_orders, s.first_order_date, s.latest_order_date,
       current_timestamp as dbt_loaded_at
from stg_customers c
left join (
    select cast(user_id as varchar) as customer_id, count(distinct order_id) as total_orders,
           min(order_date) as first_order_date, max(order_date) as latest_order_date
    from stg_orders group by 1
) s on c.customer_id = s.customer_id
"""

DIM_PRODUCTS = f"""
select p.product_id, p.title, p.category, p.description, p.image_url, p.price as list_price,
       cast(coalesce(s.orders_containing_product, 0) as bigint) as orders_containing_product,
       cast(coalesce(s.total_units_sold, 0) as bigint) as total_units_sold,
       coalesce(s.total_revenue, 0.0) as total_revenue, s.avg_selling_price, s.avg_discount_pct,
       current_timestamp as dbt_loaded_at
from stg_products p
left join (
    select product_id, count(distinct order_id) as orders_containing_product,
           sum(quantity) as total_units_sold,
           {_r2(_xsum('discounted_line_total'))} as total_revenue,
           {_r2(_xmean('unit_price'))} as avg_selling_price,
           {_r2(_xmean('discount_pct'))} as avg_discount_pct
    from int_order_items group by product_id
) s on p.product_id = s.product_id
"""

FCT_ORDERS = f"""
select o.order_id, o.user_id as customer_id, cast(o.user_id as varchar) as customer_id_str, o.order_date,
       cast(year(o.order_date) as bigint) as order_year, cast(month(o.order_date) as bigint) as order_month,
       cast(dayofweek(o.order_date) + 1 as bigint) as order_day_of_week, o.status,
       case when o.status in ('delivered', 'shipped') then 'completed'
            when o.status in ('cancelled', 'returned') then 'failed' else 'in_progress' end as status_group,
       t.total_line_items, cast(t.total_quantity as bigint) as total_quantity, t.gross_order_total,
       t.net_order_total, t.total_discount_amount,
       c.full_name as customer_name, c.city as customer_city, c.country as customer_country
from stg_orders o
left join (
    select order_id, count(*) as total_line_items, sum(quantity) as total_quantity,
           {_r2(_xsum('line_total'))} as gross_order_total,
           {_r2(_xsum('discounted_line_total'))} as net_order_total,
           {_r2(_xsum('line_total') + ' - ' + _xsum('discounted_line_total'))} as total_discount_amount
    from int_order_items group by order_id
) t on o.order_id = t.order_id
left join dim_customers c on cast(o.user_id as varchar) = c.customer_id
"""

MART_REVENUE_BY_CATEGORY = f"""
select *, {_r2('net_revenue * 100 / nullif(sum(cast(net_revenue as decimal(28,6))) over (partition by month_start), 0)')}
          as pct_of_monthly_revenue
from (
    select cast(date_trunc('month', order_date) as date) as month_start,
           cast(year(order_date) as bigint) as year, cast(month(order_date) as bigint) as month,
           coalesce(product_category, 'unknown') as product_category,
           count(distinct order_id) as distinct_orders, cast(sum(quantity) as bigint) as units_sold,
           count(distinct user_id) as distinct_customers,
           {_r2(_xsum('line_total'))} as gross_revenue,
           {_r2(_xsum('discounted_line_total'))} as net_revenue,
           {_r2(_xsum('line_total') + ' - ' + _xsum('discounted_line_total'))} as total_discount,
           {_r2(_xmean('unit_price'))} as avg_unit_price,
           {_r2(_xmean('discount_pct'))} as avg_discount_pct,
           {_r2(_xsum('discounted_line_total') + ' / nullif(sum(quantity), 0)')} as revenue_per_unit
    from int_order_items
    group by 1, 2, 3, 4
)
order by month_start desc nulls last, net_revenue desc nulls last
"""

# Models each query depends on, in build order.
MODEL_SQL = {
    "stg_orders": STG_ORDERS,
    "stg_products": STG_PRODUCTS,
    "stg_customers": STG_CUSTOMERS,
    "cart_elements": CART_ELEMENTS,
    "int_order_items": INT_ORDER_ITEMS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fct_orders": FCT_ORDERS,
    "mart_revenue_by_category": MART_REVENUE_BY_CATEGORY,
}


def with_models(final_select: str, models: list[str]) -> str:
    """A standalone query: the named models as CTEs, then ``final_select``."""
    if not models:
        return final_select
    ctes = ",\n".join(f"{m} as ({MODEL_SQL[m]})" for m in models)
    body = final_select.lstrip()
    if body.lower().startswith("with "):
        return f"with {ctes},\n{body[5:]}"
    return f"with {ctes}\n{body}"


def _mean(x: str) -> str:
    return f"({_xsum(x)} / nullif(count({x}), 0))"


def _month(x: str) -> str:
    return f"cast(date_trunc('month', {x}) as date)"


CUSTOMER_SPEND_SUMMARY = f"""
select customer_id, count(distinct order_id) as orders, count(*) as order_rows,
       coalesce({_xsum('net_order_total')}, 0) as net_spend, {_mean('net_order_total')} as avg_order_value,
       min(order_date) as first_order_date, max(order_date) as latest_order_date,
       bool_or(customer_name is not null) as has_profile
from fct_orders group by customer_id
"""

TOP_CUSTOMERS_BY_COUNTRY = f"""
select customer_country, customer_id, net_spend, spend_rank from (
    select *, cast(rank() over (partition by customer_country order by net_spend desc) as bigint) as spend_rank
    from (select customer_country, customer_id, coalesce({_xsum('net_order_total')}, 0) as net_spend
          from fct_orders where customer_country is not null group by 1, 2)
) where spend_rank <= 5
"""

REVENUE_BY_COUNTRY = f"""
select customer_country, count(*) as order_rows, count(distinct customer_id) as customers,
       coalesce({_xsum('net_order_total')}, 0) as net_revenue
from fct_orders group by customer_country
"""

REVENUE_BY_AGE_BAND = f"""
with people as (
    select customer_id,
           case when age_years is null then 'unknown' when age_years < 25 then 'under_25'
                when age_years < 35 then '25_34' when age_years < 45 then '35_44'
                when age_years < 55 then '45_54' when age_years < 65 then '55_64' else '65_plus' end as age_band,
           coalesce(gender, 'unknown') as gender
    from dim_customers),
sales as (
    select p.age_band, p.gender, count(distinct f.order_id) as orders,
           coalesce({_xsum('f.net_order_total')}, 0) as net_revenue
    from fct_orders f join people p on f.customer_id_str = p.customer_id group by 1, 2),
heads as (select age_band, gender, count(*) as customers from people group by 1, 2)
select h.age_band, h.gender, h.customers, coalesce(s.orders, 0) as orders, coalesce(s.net_revenue, 0) as net_revenue
from heads h left join sales s on h.age_band = s.age_band and h.gender = s.gender
"""

MONTHLY_ACTIVE_CUSTOMERS = f"""
select {_month('order_date')} as month_start, count(distinct customer_id) as active_customers,
       count(distinct order_id) as orders
from fct_orders where order_date is not null group by 1
"""

_BUYER_MONTHS = f"""
    select customer_id, month_start, net, min(month_start) over (partition by customer_id) as first_month
    from (select customer_id, {_month('order_date')} as month_start, {_xsum('net_order_total')} as net
          from fct_orders where order_date is not null group by 1, 2)
"""

NEW_VS_RETURNING_REVENUE = f"""
select month_start,
       count(*) filter (where month_start = first_month) as new_customers,
       count(*) filter (where month_start > first_month) as returning_customers,
       coalesce(cast(sum(cast(net as decimal(28,6))) filter (where month_start = first_month) as double), 0) as new_net_revenue,
       coalesce(cast(sum(cast(net as decimal(28,6))) filter (where month_start > first_month) as double), 0) as returning_net_revenue
from ({_BUYER_MONTHS}) group by month_start
"""

COHORT_RETENTION = f"""
with x as (select first_month as cohort_month, cast(datediff('month', first_month, month_start) as bigint) as months_since,
                  customer_id from ({_BUYER_MONTHS})),
sizes as (select cohort_month, count(*) as cohort_size from x where months_since = 0 group by 1)
select a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
       a.active_customers / s.cohort_size as retention
from (select cohort_month, months_since, count(*) as active_customers from x group by 1, 2) a
join sizes s on a.cohort_month = s.cohort_month
"""

RFM_SEGMENTS = f"""
with b as (
    select customer_id, cast(current_date - max(order_date) as bigint) as recency_days,
           count(distinct order_id) as frequency, coalesce({_xsum('net_order_total')}, 0) as monetary
    from fct_orders group by customer_id having max(order_date) is not null),
n as (select count(*) as n from b),
r as (
    select b.*,
           cast(1 + (5 * (rank() over (order by recency_days desc) - 1)) // n.n as bigint) as r_score,
           cast(1 + (5 * (rank() over (order by frequency) - 1)) // n.n as bigint) as f_score,
           cast(1 + (5 * (rank() over (order by monetary) - 1)) // n.n as bigint) as m_score
    from b, n)
select customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       r_score * 100 + f_score * 10 + m_score as rfm
from r
"""

REVENUE_BY_STATUS_GROUP_MONTH = f"""
select {_month('order_date')} as month_start, status_group, count(*) as order_rows,
       count(distinct order_id) as orders, coalesce({_xsum('net_order_total')}, 0) as net_revenue,
       count(*) filter (where net_order_total is null) as orders_without_lines
from fct_orders group by 1, 2
"""

WEEKDAY_REVENUE = f"""
select order_day_of_week, count(*) as order_rows, coalesce({_xsum('net_order_total')}, 0) as net_revenue,
       {_mean('net_order_total')} as avg_order_value
from fct_orders where order_day_of_week is not null group by 1
"""

BASKET_METRICS_BY_MONTH = f"""
select {_month('order_date')} as month_start, count(*) as order_rows, count(total_line_items) as rows_with_lines,
       avg(total_line_items) as avg_lines, avg(total_quantity) as avg_quantity,
       {_mean('net_order_total')} as avg_net_value
from fct_orders where order_date is not null group by 1
"""

ORDER_VALUE_HISTOGRAM = f"""
select floor(net_order_total / 50.0) * 50.0 as bucket_start, count(*) as order_rows,
       {_xsum('net_order_total')} as net_revenue
from fct_orders where net_order_total is not null group by 1
"""

DAILY_REVENUE = f"""
select order_date, count(distinct order_id) as orders, count(*) as lines,
       cast(coalesce(sum(quantity), 0) as bigint) as units,
       coalesce({_xsum('line_total')}, 0) as gross_revenue,
       coalesce({_xsum('discounted_line_total')}, 0) as net_revenue
from int_order_items where order_date is not null group by 1
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
select product_category, product_id, net_revenue, units, sales_rank from (
    select *, cast(rank() over (partition by product_category order by net_revenue desc) as bigint) as sales_rank
    from (select coalesce(product_category, 'unknown') as product_category, product_id,
                 coalesce({_xsum('discounted_line_total')}, 0) as net_revenue,
                 cast(coalesce(sum(quantity), 0) as bigint) as units
          from int_order_items where product_id is not null group by 1, 2)
) where sales_rank <= 10
"""

DISCOUNT_BAND_SUMMARY = f"""
select band, count(*) as lines, cast(coalesce(sum(quantity), 0) as bigint) as units,
       coalesce({_xsum('line_total')}, 0) as gross_revenue,
       coalesce({_xsum('discounted_line_total')}, 0) as net_revenue
from (select *, case when discount_pct is null or discount_pct = 0 then 'none' when discount_pct < 0 then 'negative'
                     when discount_pct <= 5 then '0-5' when discount_pct <= 10 then '5-10'
                     when discount_pct <= 20 then '10-20' else '20+' end as band
      from int_order_items)
group by band
"""

PRICE_MISMATCH_LINES = """
select i.order_id, i.product_id, i.unit_price, p.price as list_price, i.unit_price - p.price as difference
from int_order_items i join stg_products p on i.product_id = p.product_id
where i.unit_price is not null and p.price is not null and abs(i.unit_price - p.price) > 0.01
"""

UNCATALOGUED_SALES = f"""
select product_id, count(*) as lines, count(distinct order_id) as orders,
       cast(coalesce(sum(quantity), 0) as bigint) as units,
       {_r2(f"coalesce({_xsum('discounted_line_total')}, 0)")} as net_revenue
from int_order_items
where product_id is not null and product_id not in (select product_id from stg_products)
group by product_id
"""

CATEGORY_MONTH_OVER_MONTH = """
select c.month_start, c.product_category, c.net_revenue, p.net_revenue as prev_net_revenue,
       (c.net_revenue - p.net_revenue) / nullif(p.net_revenue, 0) * 100 as growth_pct
from mart_revenue_by_category c
left join mart_revenue_by_category p
  on p.product_category = c.product_category and cast(p.month_start + interval 1 month as date) = c.month_start
where c.month_start is not null
"""

REVENUE_CHANGE_DRIVERS = f"""
with sold as (
    select coalesce(product_category, 'unknown') as category, coalesce(cast(product_id as varchar), '') as product,
           {_month('order_date')} as month, sum(quantity) as u, {_xsum('discounted_line_total')} as r
    from int_order_items
    where order_date is not null and quantity is not null and discounted_line_total is not null
    group by all
), months as (
    select a.category, a.month, b.month as before
    from (select distinct category, month from sold) a join (select distinct category, month from sold) b
      on a.category = b.category and a.month = cast(b.month + interval 1 month as date)
), sides as (
    select m.category, m.month, p.product, coalesce(n.u, 0) as u1, coalesce(n.r, 0) as r1,
           coalesce(o.u, 0) as u0, coalesce(o.r, 0) as r0
    from months m join (select distinct category, product from sold) p on p.category = m.category
    left join sold n on n.category = m.category and n.product = p.product and n.month = m.month
    left join sold o on o.category = m.category and o.product = p.product and o.month = m.before
)
select month as month_start, category, {_xsum('r1')} as net_revenue, {_xsum('r0')} as prev_net_revenue,
       sum(case when u0 > 0 and u1 > 0 then (u1 - u0) * r0 / u0 else 0 end) as volume_effect,
       sum(case when u0 > 0 and u1 > 0 then r1 - u1 * r0 / u0 else 0 end) as price_effect,
       sum(case when u0 > 0 and u1 > 0 then 0 else r1 end) as new_effect,
       sum(case when u0 > 0 and u1 > 0 then 0 else -r0 end) as lost_effect
from sides group by month, category
"""

POINT_IN_TIME_ORDER_LINES = f"""
with catalogue as (
    select product_id, run_date, case when isfinite(price) then price end as price, lower({_trim('category')}) as category
    from raw_products where product_id is not null
    qualify row_number() over (
        partition by product_id, run_date
        order by title nulls last, raw_products.category nulls last, description nulls last, image nulls last,
                 raw_products.price nulls last) = 1
), profiles as (
    select customer_id, run_date, {_title('city')} as city, {_title('country')} as country
    from raw_customers where customer_id is not null and email is not null
    qualify row_number() over (
        partition by customer_id, run_date
        order by registered_at desc nulls last, first_name nulls last, last_name nulls last, email nulls last,
                 phone nulls last, gender nulls last, date_of_birth nulls last, raw_customers.city nulls last,
                 raw_customers.country nulls last) = 1
)
select i.order_id, i.user_id, i.order_date, i.product_id, i.quantity, i.unit_price, p.price as list_price,
       p.category as list_category, c.city as customer_city, c.country as customer_country
from int_order_items i
asof left join catalogue p on i.product_id = p.product_id and i.order_date >= p.run_date
asof left join profiles c on cast(i.user_id as varchar) = c.customer_id and i.order_date >= c.run_date
"""

CATEGORY_RUNNING_REVENUE = """
select month_start, product_category, net_revenue,
       cast(sum(cast(net_revenue as decimal(28,6))) over w as double) as running_net_revenue,
       count(*) over w as months_active
from mart_revenue_by_category where month_start is not null
window w as (partition by product_category order by month_start rows between unbounded preceding and current row)
"""

ORPHAN_ORDER_CUSTOMERS = """
select user_id, count(distinct order_id) as orders, count(*) as order_rows,
       min(order_date) as first_order_date, max(order_date) as latest_order_date
from stg_orders
where cast(user_id as varchar) not in (select customer_id from stg_customers)
group by user_id
"""

CUSTOMER_REGISTRATIONS_BY_MONTH = f"""
select {_month("timezone('UTC', registered_at)")} as month_start, country, count(*) as registrations,
       count(distinct case when contains(email, '@') then regexp_extract(email, '@([^@]*)$', 1) end) as email_domains
from stg_customers group by 1, 2
"""

ORDER_STATUS_TRANSITIONS = f"""
select order_id, from_run_date, to_run_date, from_status, to_status from (
    select order_id, lag(run_date) over w as from_run_date, run_date as to_run_date,
           lag(status) over w as from_status, status as to_status
    from (select order_id, run_date, min(lower({_trim('status')})) as status
          from raw_orders where order_id is not null group by 1, 2)
    window w as (partition by order_id order by run_date)
) where from_run_date is not null and from_status is distinct from to_status
"""

PRODUCT_PRICE_HISTORY = """
select product_id, from_run_date, to_run_date, old_price, new_price,
       (new_price - old_price) / nullif(old_price, 0) * 100 as change_pct
from (
    select product_id, lag(run_date) over w as from_run_date, run_date as to_run_date,
           lag(price) over w as old_price, price as new_price
    from (select product_id, run_date, min(case when isfinite(price) then price end) as price
          from raw_products where product_id is not null group by 1, 2)
    window w as (partition by product_id order by run_date)
) where from_run_date is not null and old_price is not null and new_price is not null and old_price <> new_price
"""

LATE_LANDED_ORDERS = f"""
select order_id, user_id, {_utc_date('"date"')} as order_date, run_date,
       cast(run_date - {_utc_date('"date"')} as bigint) as lag_days
from raw_orders where "date" is not null and run_date - {_utc_date('"date"')} > 7
"""


def _landing_volume(table: str, key: str) -> str:
    return f"""
    select '{table}' as table_name, run_date, cast(sum(n) as bigint) as row_count,
           cast(coalesce(sum(n) filter (where k is null), 0) as bigint) as null_keys,
           count(k) as distinct_keys, count(*) filter (where k is not null and n > 1) as repeated_keys
    from (select run_date, {key} as k, count(*) as n from {table} group by 1, 2) group by run_date
    """


LANDING_VOLUME_BY_RUN_DATE = " union all ".join([
    _landing_volume("raw_orders", "order_id"), _landing_volume("raw_products", "product_id"),
    _landing_volume("raw_customers", "customer_id"),
])

# Stored columns of the three bronze tables, with whether each is text.
RAW_COLUMNS = {
    "raw_orders": [("run_date", False), ("order_id", False), ("user_id", False), ("date", False),
                   ("products", True), ("status", True)],
    "raw_products": [("run_date", False), ("product_id", False), ("title", True), ("price", False),
                     ("description", True), ("category", True), ("image", True), ("rating", False)],
    "raw_customers": [("run_date", False), ("customer_id", True), ("first_name", True), ("last_name", True),
                      ("email", True), ("phone", True), ("gender", True), ("date_of_birth", False),
                      ("city", True), ("country", True), ("registered_at", False)],
}

PROFILE_RAW_COLUMNS = " union all ".join(
    f"""select '{t}' as table_name, '{c}' as column_name, count(*) as row_count,
               count(*) filter (where "{c}" is null) as null_count, count(distinct "{c}") as distinct_count,
               {f'cast(min(length("{c}")) as bigint)' if text else 'null::bigint'} as min_length,
               {f'cast(max(length("{c}")) as bigint)' if text else 'null::bigint'} as max_length
        from {t}"""
    for t, cols in RAW_COLUMNS.items() for c, text in cols
)

MERGE_PRODUCT_CATALOG = """
select r.product_id, r.title, r.price, r.description, r.category, r.image,
       a.first_run_date, a.last_run_date, a.landings
from (
    select *, row_number() over (
        partition by product_id
        order by run_date desc, title nulls last, price nulls last, description nulls last,
                 category nulls last, image nulls last) as rn
    from raw_products where product_id is not null
) r
join (select product_id, min(run_date) as first_run_date, max(run_date) as last_run_date,
             count(distinct run_date) as landings
      from raw_products where product_id is not null group by 1) a on r.product_id = a.product_id
where r.rn = 1
"""

_BASKETS = """
baskets as (select distinct order_id, product_id from int_order_items
            where order_id is not null and product_id is not null),
support as (select product_id, count(*) as orders from baskets group by 1)
"""

PRODUCT_CO_PURCHASE_PAIRS = f"""
with {_BASKETS},
pairs as (select x.product_id as a, y.product_id as b, count(*) as orders_together
          from baskets x join baskets y on x.order_id = y.order_id and x.product_id < y.product_id
          group by 1, 2 having count(*) >= 3)
select a as product_a, b as product_b, orders_together, sa.orders as orders_a, sb.orders as orders_b
from pairs join support sa on sa.product_id = a join support sb on sb.product_id = b
"""

FREQUENT_PRODUCT_SETS = f"""
with {_BASKETS},
n as (select count(distinct order_id) as n, greatest(3, cast(ceil(count(distinct order_id) / 1000) as bigint)) as m
      from baskets),
f as (select s.product_id from support s, n where s.orders >= n.m),
fb as (select b.* from baskets b join f on b.product_id = f.product_id),
sets as (
    select [product_id] as items, orders from support, n where orders >= n.m
    union all
    select [x.product_id, y.product_id], count(*) from fb x join fb y
      on x.order_id = y.order_id and x.product_id < y.product_id
    group by x.product_id, y.product_id having count(*) >= (select m from n)
    union all
    select [x.product_id, y.product_id, z.product_id], count(*) from fb x
      join fb y on x.order_id = y.order_id and x.product_id < y.product_id
      join fb z on x.order_id = z.order_id and y.product_id < z.product_id
    group by x.product_id, y.product_id, z.product_id having count(*) >= (select m from n))
select items, cast(len(items) as bigint) as set_size, cast(orders as bigint) as orders, orders / n.n as support
from sets, n
"""


# Quality checks -------------------------------------------------------------------

# The declared range rules as SQL predicates, keyed by (table, column).
EXPRESSION_SQL = {
    ("stg_products", "price"): "price >= 0",
    ("dim_customers", "total_orders"): "total_orders >= 0",
    ("dim_products", "list_price"): "list_price >= 0",
    ("fct_orders", "net_order_total"): "net_order_total >= 0",
    ("mart_revenue_by_category", "net_revenue"): "net_revenue >= 0",
    ("mart_revenue_by_category", "pct_of_monthly_revenue"): "pct_of_monthly_revenue between 0 and 100",
}


def _quality():
    from cartlake.plans import quality
    return quality


def _not_null_sql() -> str:
    q = _quality()
    return " union all ".join(
        f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {c} is null) as failures from {t}"
        for t, c in q.NOT_NULL_CHECKS
    )


def _unique_sql() -> str:
    q = _quality()
    return " union all ".join(
        f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as value, count(*) as occurrences "
        f"from {t} where {c} is not null group by {c} having count(*) > 1"
        for t, c in q.UNIQUE_CHECKS
    )


def _accepted_sql() -> str:
    q = _quality()
    return " union all ".join(
        f"select '{t}' as table_name, '{c}' as column_name, {c} as value, count(*) as occurrences from {t} "
        f"where {c} is not null and {c} not in ({', '.join(repr(v) for v in values)}) group by {c}"
        for t, c, values in q.ACCEPTED_VALUES_CHECKS
    )


def _expression_sql() -> str:
    q = _quality()
    return " union all ".join(
        f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where not ({EXPRESSION_SQL[(t, c)]})) as failures from {t}"
        for t, c, _ in q.EXPRESSION_CHECKS
    )


CHECK_DUPLICATE_ORDERS = """
select order_id, count(*) as row_count from fct_orders group by order_id having count(*) > 1
"""

CHECK_REVENUE_RECONCILES = f"""
select f.order_id, f.net_order_total, c.calculated_total, abs(f.net_order_total - c.calculated_total) as discrepancy
from fct_orders f
join (select order_id, {_r2(_xsum('discounted_line_total'))} as calculated_total from int_order_items group by 1) c
  on f.order_id = c.order_id
where f.net_order_total is not null and abs(f.net_order_total - c.calculated_total) > 0.01
"""

# Order-event messages ---------------------------------------------------------------

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"

PARSED_MESSAGES = f"""
select message_id, publish_time, data, reason,
       case when reason is null then json_extract_string(txt, '$.order_id') end as order_id,
       case when reason is null then json_extract_string(txt, '$.customer_id') end as customer_id,
       case when reason is null then json_extract_string(txt, '$.product_id') end as product_id,
       case when reason is null then cast(json_extract(txt, '$.amount') as double) end as amount,
       case when reason is null then json_extract_string(txt, '$.status') end as status,
       case when reason is null then try_cast(json_extract_string(txt, '$.event_time') as timestamp) end as event_time
from (
    select *,
        case when txt is null then 'bad_utf8'
             when not json_valid(txt) then 'bad_json'
             else case when json_type(txt) <> 'OBJECT' then 'not_object'
                  when coalesce(json_type(txt, '$.order_id'), 'NULL') = 'NULL'
                    or coalesce(json_type(txt, '$.customer_id'), 'NULL') = 'NULL'
                    or coalesce(json_type(txt, '$.product_id'), 'NULL') = 'NULL'
                    or coalesce(json_type(txt, '$.amount'), 'NULL') = 'NULL' then 'missing_field'
                  when json_type(txt, '$.order_id') <> 'VARCHAR' or json_type(txt, '$.customer_id') <> 'VARCHAR'
                    or json_type(txt, '$.product_id') <> 'VARCHAR'
                    or json_type(txt, '$.amount') not in ('BIGINT', 'UBIGINT', 'DOUBLE')
                    or coalesce(json_type(txt, '$.status'), 'NULL') not in ('NULL', 'VARCHAR')
                    or (coalesce(json_type(txt, '$.event_time'), 'NULL') <> 'NULL'
                        and (json_type(txt, '$.event_time') <> 'VARCHAR'
                             or not regexp_full_match(json_extract_string(txt, '$.event_time'), '{_ISO}')
                             or try_cast(json_extract_string(txt, '$.event_time') as timestamp) is null)) then 'bad_type'
                  when len(list_filter(json_keys(txt), lambda k: k not in
                       ('order_id', 'customer_id', 'product_id', 'amount', 'status', 'event_time', 'ingested_at'))) > 0
                    then 'unknown_field'
                  end
        end as reason
    from (select message_id, publish_time, data, try(decode(data)) as txt from order_messages)
)
"""

STREAM_ORDER_EVENTS = f"""
select order_id, customer_id, product_id, amount, status, event_time
from ({PARSED_MESSAGES}) where reason is null
"""

STREAM_REJECTED_MESSAGES = f"""
select message_id, publish_time, data, reason from ({PARSED_MESSAGES}) where reason is not null
"""

_ACCEPTED = f"accepted as (select * from ({PARSED_MESSAGES}) where reason is null)"

STREAM_DEDUP_MESSAGES = f"""
with {_ACCEPTED}
select message_id, any_value(publish_time) as publish_time, any_value(order_id) as order_id,
       any_value(customer_id) as customer_id, any_value(product_id) as product_id, any_value(amount) as amount,
       any_value(status) as status, any_value(event_time) as event_time
from accepted group by message_id
"""

STREAM_HOURLY_AMOUNTS = f"""
with {_ACCEPTED}
select date_trunc('hour', event_time) as window_start, date_trunc('hour', event_time) + interval 1 hour as window_end,
       count(*) as events, count(distinct order_id) as orders, {_xsum('amount')} as total_amount,
       count(*) filter (where status = 'cancelled') as cancelled
from accepted where event_time is not null group by 1, 2
"""

STREAM_PRODUCT_STATUS_COUNTS = f"""
with {_ACCEPTED}
select product_id, status, count(*) as events, {_xsum('amount')} as total_amount,
       min(amount) as min_amount, max(amount) as max_amount
from accepted group by 1, 2
"""

STREAM_CUSTOMER_TOTALS = f"""
with {_ACCEPTED}
select customer_id, count(*) as events, count(distinct order_id) as orders, {_xsum('amount')} as total_amount,
       min(event_time) as first_event_time, max(event_time) as last_event_time
from accepted group by 1
"""

STREAM_DAILY_STATUS_MIX = f"""
with {_ACCEPTED}
select cast(event_time as date) as event_date, count(*) as events,
       count(*) filter (where status = 'pending') as pending,
       count(*) filter (where status = 'confirmed') as confirmed,
       count(*) filter (where status = 'cancelled') as cancelled,
       count(*) filter (where status is null or status not in ('pending', 'confirmed', 'cancelled')) as other_status,
       count(*) filter (where status = 'cancelled') / count(*) as cancelled_share
from accepted where event_time is not null group by 1
"""

STREAM_LATE_EVENTS = f"""
with {_ACCEPTED}
select message_id, order_id, event_time, publish_time,
       cast(floor((epoch_us(publish_time) - epoch_us(event_time)) / 1000000) as bigint) as delay_seconds
from accepted
where event_time is not null and epoch_us(publish_time) - epoch_us(event_time) > 3600000000
"""

CHECK_STREAM_AMOUNTS = f"""
with {_ACCEPTED}
select order_id, customer_id, product_id, amount, status, event_time from accepted
where amount is null or amount <= 0 or customer_id is null or product_id is null
"""

# Landed files ----------------------------------------------------------------------

_GOOD_BODY = "(json_valid(body) and json_type(body) = 'ARRAY')"


def _latest_day(entity: str) -> str:
    return (f"records as (select unnest(from_json(body, '[\"json\"]')) as r from landed_files "
            f"where entity = '{entity}' and run_date = (select max(run_date) from landed_files where entity = '{entity}'))")


LOAD_RAW_ORDERS = f"""
with {_latest_day('orders')}
select cast(json_extract(r, '$.id') as bigint) as order_id, cast(json_extract(r, '$.userId') as bigint) as user_id,
       cast(json_extract_string(r, '$.date') as timestamptz) as "date",
       case when coalesce(json_type(r, '$.products'), 'NULL') = 'NULL' then '[]'
            else cast(json_extract(r, '$.products') as varchar) end as products,
       'unknown' as status
from records
"""

LOAD_RAW_PRODUCTS = f"""
with {_latest_day('products')}
select cast(json_extract(r, '$.id') as bigint) as product_id, json_extract_string(r, '$.title') as title,
       try_cast(json_extract_string(r, '$.price') as double) as price,
       json_extract_string(r, '$.description') as description, json_extract_string(r, '$.category') as category,
       json_extract_string(r, '$.image') as image
from records
"""

LOAD_RAW_CUSTOMERS = f"""
with {_latest_day('customers')}
select json_extract_string(r, '$.customer_id') as customer_id, json_extract_string(r, '$.first_name') as first_name,
       json_extract_string(r, '$.last_name') as last_name, json_extract_string(r, '$.email') as email,
       json_extract_string(r, '$.phone') as phone, json_extract_string(r, '$.gender') as gender,
       try_cast(json_extract_string(r, '$.date_of_birth') as timestamptz) as date_of_birth,
       json_extract_string(r, '$.city') as city, json_extract_string(r, '$.country') as country,
       try_cast(json_extract_string(r, '$.registered_at') as timestamptz) as registered_at
from records
"""

LAND_DAILY_FILES = f"""
select entity, run_date, count(*) filter (where good) as good_files, count(*) filter (where not good) as bad_files,
       cast(coalesce(sum(n), 0) as bigint) as records
from (select entity, run_date, {_GOOD_BODY} as good,
             case when {_GOOD_BODY} then json_array_length(body) end as n from landed_files)
group by 1, 2
"""

LOAD_ORDERS_DATE_SCOPED = f"""
with good_days as (select run_date from landed_files where entity = 'orders' group by 1 having bool_and({_GOOD_BODY})),
records as (select run_date, unnest(from_json(body, '["json"]')) as r from landed_files
            where entity = 'orders' and run_date in (select run_date from good_days))
select run_date, cast(json_extract(r, '$.id') as bigint) as order_id, cast(json_extract(r, '$.userId') as bigint) as user_id,
       cast(json_extract_string(r, '$.date') as timestamptz) as "date",
       case when coalesce(json_type(r, '$.products'), 'NULL') = 'NULL' then '[]'
            else cast(json_extract(r, '$.products') as varchar) end as products,
       'unknown' as status
from records
"""



def _quality_report_sql() -> str:
    q = _quality()
    declared = (
        [(t, "not_null", c) for t, c in q.NOT_NULL_CHECKS] + [(t, "unique", c) for t, c in q.UNIQUE_CHECKS]
        + [(t, "accepted_values", c) for t, c, _ in q.ACCEPTED_VALUES_CHECKS]
        + [(t, "expression", c) for t, c, _ in q.EXPRESSION_CHECKS]
    )
    values = ", ".join(f"('{t}', '{k}', '{c}')" for t, k, c in declared)
    warn = " or ".join(
        f"(check_type = '{k}' and table_name = '{t}' and column_name = '{c}')" for k, t, c in sorted(q.WARN_CHECKS))
    return f"""
with {_ACCEPTED},
counted as (
    select table_name, 'not_null' as check_type, column_name, failures from ({_not_null_sql()})
    union all
    select table_name, 'unique', column_name, count(*) from ({_unique_sql()}) group by 1, 3
    union all
    select table_name, 'accepted_values', column_name, count(*) from ({_accepted_sql()}) group by 1, 3
    union all
    select table_name, 'expression', column_name, failures from ({_expression_sql()})
),
graded as (
    select d.table_name, d.check_type, d.column_name, cast(coalesce(c.failures, 0) as bigint) as failures
    from (values {values}) as d(table_name, check_type, column_name)
    left join counted c on c.table_name = d.table_name and c.check_type = d.check_type and c.column_name = d.column_name
    union all
    select 'fct_orders', 'duplicate_orders', null, (select count(*) from ({CHECK_DUPLICATE_ORDERS}))
    union all
    select 'fct_orders', 'revenue_reconciles', null, (select count(*) from ({CHECK_REVENUE_RECONCILES}))
    union all
    select 'streaming_orders', 'stream_amounts', null,
           (select count(*) from accepted where amount is null or amount <= 0 or customer_id is null or product_id is null)
)
select table_name, check_type, column_name,
       case when {warn} then 'warn' else 'error' end as severity,
       failures,
       case when failures = 0 then 'pass' when {warn} then 'warn' else 'fail' end as result
from graded
"""



# Single steps ------------------------------------------------------------------------

STEP_SQL = {
    "trim_text": f"select product_id, title, {_trim('title')} as trimmed from raw_products",
    "lower_text": f"select order_id, status, lower({_trim('status')}) as normalised from raw_orders",
    "title_case": f"""select customer_id, first_name, last_name, city, {_title('first_name')} as first_titled,
                      {_title('last_name')} as last_titled, {_title('city')} as city_titled from raw_customers""",
    "timestamp_to_date": f"select order_id, \"date\", {_utc_date('\"date\"')} as order_date from raw_orders",
    "project_rename": "select product_id, title, image as image_url, price as list_price from raw_products",
    "drop_null_keys": "select * from raw_orders where order_id is not null and user_id is not null",
    "scan_table": "select * from raw_orders",
    "strict_cast": f"""select order_id, cast(user_id as varchar) as user_id_text, {_utc_date('\"date\"')} as order_date
                       from raw_orders""",
}



def _components_sql() -> str:
    """Connected components of the co-purchase pairs by recursive reachability
    (quadratic in a component's size; meant for test-sized tables)."""
    models = ",\n".join(f"{m} as ({MODEL_SQL[m]})" for m in ["stg_orders", "stg_products", "cart_elements", "int_order_items"])
    return f"""
with recursive {models},
pairs as ({PRODUCT_CO_PURCHASE_PAIRS}),
edges as (select product_a as u, product_b as v from pairs union select product_b, product_a from pairs),
reach(node, other) as (
    select u, v from edges
    union
    select r.node, e.v from reach r join edges e on r.other = e.u
)
select node as product_id, least(node, min(other)) as component_id, count(distinct other) as component_size
from reach group by node
"""


_SILVER = ["stg_orders", "stg_products", "cart_elements", "int_order_items"]
_GOLD = ["stg_orders", "stg_products", "stg_customers", "cart_elements", "int_order_items", "dim_customers"]

_ALL = _GOLD + ["dim_products", "fct_orders", "mart_revenue_by_category"]

REVENUE_CUBE = f"""
select case when grouping(month_start, category, country, status_group) = 15 then 'total' else concat_ws('+',
           case when grouping(month_start) = 0 then 'month_start' end,
           case when grouping(category) = 0 then 'category' end,
           case when grouping(country) = 0 then 'country' end,
           case when grouping(status_group) = 0 then 'status_group' end) end as level,
       month_start, category, country, status_group, count(distinct order_id) as orders,
       count(distinct user_id) as customers, coalesce(cast(sum(quantity) as bigint), 0) as units,
       coalesce({_xsum('discounted_line_total')}, 0) as net_revenue
from (
    select cast(date_trunc('month', i.order_date) as date) as month_start,
           coalesce(i.product_category, 'unknown') as category, coalesce(c.country, 'unknown') as country,
           f.status_group, i.order_id, i.user_id, i.quantity, i.discounted_line_total
    from int_order_items i
    left join stg_customers c on c.customer_id = cast(i.user_id as varchar)
    left join (select distinct status, status_group from fct_orders) f on f.status is not distinct from i.status
)
group by cube (month_start, category, country, status_group)
"""

CURRENT_ORDER_ROWS = """
(select * exclude (rn) from (
    select *, min(run_date) over (partition by order_id) as first_run_date,
           row_number() over (partition by order_id order by run_date desc nulls last, user_id, "date" nulls last,
                              status nulls last, products nulls last) as rn
    from raw_orders where order_id is not null and user_id is not null) where rn = 1)
"""

MERGE_CURRENT_ORDERS = f"""
with current_rows as {CURRENT_ORDER_ROWS},
stg_orders as ({STG_ORDERS.replace('from raw_orders', 'from current_rows')}),
stg_products as ({STG_PRODUCTS}),
cart_elements as ({CART_ELEMENTS}),
int_order_items as ({INT_ORDER_ITEMS}),
totals as (
    select order_id, count(*) as total_line_items, sum(quantity) as total_quantity,
           {_r2(_xsum('discounted_line_total'))} as net_order_total
    from int_order_items group by order_id)
select o.order_id, o.user_id, o.order_date, o.status, t.total_line_items, t.total_quantity, t.net_order_total,
       r.first_run_date, r.run_date as last_run_date
from stg_orders o join current_rows r using (order_id) left join totals t using (order_id)
"""

REVENUE_RESTATEMENTS = f"""
with months as (select distinct cast(date_trunc('month', run_date) as date) as a from raw_orders),
known as (
    -- Every month's current carts, each numbered as an order of its own.
    select * replace (row_number() over () as order_id) from (
        select m.a, r.* from months m join raw_orders r on r.run_date < m.a + interval 1 month
        where order_id is not null and user_id is not null
        qualify row_number() over (partition by m.a, order_id order by run_date desc, user_id, "date" nulls last,
                                   status nulls last, products nulls last) = 1)),
stg_orders as ({STG_ORDERS.replace('from raw_orders', 'from known')}),
stg_products as ({STG_PRODUCTS}),
cart_elements as ({CART_ELEMENTS}),
int_order_items as ({INT_ORDER_ITEMS}),
totals as (select order_id, {_r2(_xsum('discounted_line_total'))} as net from int_order_items group by order_id),
figures as (
    select k.a, {_month('o.order_date')} as month_start,
           case when o.status in ('delivered', 'shipped') then 'completed'
                when o.status in ('cancelled', 'returned') then 'failed' else 'in_progress' end as status_group,
           count(*) as orders, coalesce({_xsum('t.net')}, 0) as net
    from known k join stg_orders o using (order_id) left join totals t using (order_id) group by all),
grid as (
    select g.month_start, g.status_group, m.a, coalesce(f.orders, 0) as orders, coalesce(f.net, 0) as net
    from (select distinct month_start, status_group from figures) g cross join months m
    left join figures f on f.a = m.a and f.status_group = g.status_group and f.month_start is not distinct from g.month_start)
select month_start, status_group, a as known_month, orders, net as net_revenue, prev_orders, prev_net as prev_net_revenue
from (select *, lag(orders, 1, 0) over w as prev_orders, lag(net, 1, 0) over w as prev_net
      from grid window w as (partition by month_start, status_group order by a))
where orders <> prev_orders or net <> prev_net
"""

# Query name -> standalone SQL stating its result.
QUERY_SQL = {
    "stg_orders": with_models("select * from stg_orders", ["stg_orders"]),
    "stg_products": with_models("select * from stg_products", ["stg_products"]),
    "stg_customers": with_models("select * from stg_customers", ["stg_customers"]),
    "int_order_items": with_models("select * from int_order_items", _SILVER),
    "quarantine_bad_cart_items": with_models(QUARANTINE_BAD_CART_ITEMS, ["stg_orders", "cart_elements"]),
    "dim_customers": with_models("select * from dim_customers", _GOLD),
    "dim_products": with_models(DIM_PRODUCTS, _SILVER),
    "fct_orders": with_models(FCT_ORDERS, _GOLD),
    "mart_revenue_by_category": with_models(MART_REVENUE_BY_CATEGORY, _SILVER),
    "uncatalogued_sales": with_models(UNCATALOGUED_SALES, _SILVER),
    "customer_spend_summary": with_models(CUSTOMER_SPEND_SUMMARY, _GOLD + ["fct_orders"]),
    "top_customers_by_country": with_models(TOP_CUSTOMERS_BY_COUNTRY, _GOLD + ["fct_orders"]),
    "revenue_by_country": with_models(REVENUE_BY_COUNTRY, _GOLD + ["fct_orders"]),
    "revenue_by_age_band": with_models(REVENUE_BY_AGE_BAND, _GOLD + ["fct_orders"]),
    "monthly_active_customers": with_models(MONTHLY_ACTIVE_CUSTOMERS, _GOLD + ["fct_orders"]),
    "new_vs_returning_revenue": with_models(NEW_VS_RETURNING_REVENUE, _GOLD + ["fct_orders"]),
    "cohort_retention": with_models(COHORT_RETENTION, _GOLD + ["fct_orders"]),
    "rfm_segments": with_models(RFM_SEGMENTS, _GOLD + ["fct_orders"]),
    "revenue_by_status_group_month": with_models(REVENUE_BY_STATUS_GROUP_MONTH, _GOLD + ["fct_orders"]),
    "weekday_revenue": with_models(WEEKDAY_REVENUE, _GOLD + ["fct_orders"]),
    "basket_metrics_by_month": with_models(BASKET_METRICS_BY_MONTH, _GOLD + ["fct_orders"]),
    "order_value_histogram": with_models(ORDER_VALUE_HISTOGRAM, _GOLD + ["fct_orders"]),
    "daily_revenue": with_models(DAILY_REVENUE, _SILVER),
    "top_products_by_category": with_models(TOP_PRODUCTS_BY_CATEGORY, _SILVER),
    "discount_band_summary": with_models(DISCOUNT_BAND_SUMMARY, _SILVER),
    "price_mismatch_lines": with_models(PRICE_MISMATCH_LINES, _SILVER),
    "category_month_over_month": with_models(CATEGORY_MONTH_OVER_MONTH, _SILVER + ["mart_revenue_by_category"]),
    "revenue_change_drivers": with_models(REVENUE_CHANGE_DRIVERS, _SILVER),
    "point_in_time_order_lines": with_models(POINT_IN_TIME_ORDER_LINES, _SILVER),
    "category_running_revenue": with_models(CATEGORY_RUNNING_REVENUE, _SILVER + ["mart_revenue_by_category"]),
    "orphan_order_customers": with_models(ORPHAN_ORDER_CUSTOMERS, ["stg_orders", "stg_customers"]),
    "customer_registrations_by_month": with_models(CUSTOMER_REGISTRATIONS_BY_MONTH, ["stg_customers"]),
    "merge_current_orders": MERGE_CURRENT_ORDERS,
    "revenue_restatements": REVENUE_RESTATEMENTS,
    "revenue_cube": with_models(REVENUE_CUBE, _GOLD + ["fct_orders"]),
    "order_status_transitions": ORDER_STATUS_TRANSITIONS,
    "product_price_history": PRODUCT_PRICE_HISTORY,
    "late_landed_orders": LATE_LANDED_ORDERS,
    "landing_volume_by_run_date": LANDING_VOLUME_BY_RUN_DATE,
    "profile_raw_columns": PROFILE_RAW_COLUMNS,
    "merge_product_catalog": MERGE_PRODUCT_CATALOG,
    "product_co_purchase_pairs": with_models(PRODUCT_CO_PURCHASE_PAIRS, _SILVER),
    "frequent_product_sets": with_models(FREQUENT_PRODUCT_SETS, _SILVER),
    "check_not_null": with_models(_not_null_sql(), _ALL),
    "check_unique": with_models(_unique_sql(), _ALL),
    "check_accepted_values": with_models(_accepted_sql(), _ALL),
    "check_expression": with_models(_expression_sql(), _ALL),
    "check_duplicate_orders": with_models(CHECK_DUPLICATE_ORDERS, _ALL),
    "check_revenue_reconciles": with_models(CHECK_REVENUE_RECONCILES, _ALL),
    "check_stream_amounts": CHECK_STREAM_AMOUNTS,
    "quality_report": with_models(_quality_report_sql(), _ALL),
    "stream_order_events": STREAM_ORDER_EVENTS,
    "stream_rejected_messages": STREAM_REJECTED_MESSAGES,
    "stream_dedup_messages": STREAM_DEDUP_MESSAGES,
    "stream_hourly_amounts": STREAM_HOURLY_AMOUNTS,
    "stream_product_status_counts": STREAM_PRODUCT_STATUS_COUNTS,
    "stream_customer_totals": STREAM_CUSTOMER_TOTALS,
    "stream_daily_status_mix": STREAM_DAILY_STATUS_MIX,
    "stream_late_events": STREAM_LATE_EVENTS,
    "load_raw_orders": LOAD_RAW_ORDERS,
    "load_raw_products": LOAD_RAW_PRODUCTS,
    "load_raw_customers": LOAD_RAW_CUSTOMERS,
    "land_daily_files": LAND_DAILY_FILES,
    "load_orders_date_scoped": LOAD_ORDERS_DATE_SCOPED,
    **STEP_SQL,
    "co_purchase_components": _components_sql(),
    "customer_order_stats": with_models("""select cast(user_id as varchar) as customer_id,
        count(distinct order_id) as total_orders, min(order_date) as first_order_date,
        max(order_date) as latest_order_date from stg_orders group by 1""", ["stg_orders"]),
    "product_sales_stats": with_models(f"""select product_id, count(distinct order_id) as orders_containing_product,
        sum(quantity) as total_units_sold, {_r2(_xsum('discounted_line_total'))} as total_revenue,
        {_r2(_xmean('unit_price'))} as avg_selling_price, {_r2(_xmean('discount_pct'))} as avg_discount_pct
        from int_order_items group by product_id""", _SILVER),
    "order_totals": with_models(f"""select order_id, count(*) as total_line_items, sum(quantity) as total_quantity,
        {_r2(_xsum('line_total'))} as gross_order_total, {_r2(_xsum('discounted_line_total'))} as net_order_total,
        {_r2(_xsum('line_total') + ' - ' + _xsum('discounted_line_total'))} as total_discount_amount
        from int_order_items group by order_id""", _SILVER),
    "age_years": with_models("""select customer_id, date_of_birth,
        cast(year(current_date) - year(date_of_birth) as bigint) as age_years from stg_customers""", ["stg_customers"]),
    "days_since": with_models("""select customer_id, registered_at,
        cast(current_date - cast(timezone('UTC', registered_at) as date) as bigint) as days_since_registration
        from stg_customers""", ["stg_customers"]),
    "abs_difference": with_models(f"""select f.order_id, f.net_order_total, c.calculated_total,
        abs(f.net_order_total - c.calculated_total) as gap
        from fct_orders f join (select order_id, {_r2(_xsum('discounted_line_total'))} as calculated_total
                                from int_order_items group by 1) c on f.order_id = c.order_id""", _ALL),
    "status_group": with_models("""select order_id, status,
        case when status in ('delivered', 'shipped') then 'completed'
             when status in ('cancelled', 'returned') then 'failed' else 'in_progress' end as status_group
        from stg_orders""", ["stg_orders"]),
    "full_name": with_models("select customer_id, first_name, last_name, full_name from stg_customers",
                             ["stg_customers"]),
    "date_parts": with_models("""select order_id, order_date, cast(year(order_date) as bigint) as year,
        cast(month(order_date) as bigint) as month, cast(dayofweek(order_date) + 1 as bigint) as day_of_week
        from stg_orders""", ["stg_orders"]),
    "month_start": with_models("select order_id, order_date, cast(date_trunc('month', order_date) as date) as month_start "
                               "from int_order_items", _SILVER),
    "discounted_total": with_models("""select order_id, product_id, unit_price, quantity, discount_pct,
        discounted_line_total from int_order_items""", _SILVER),
    "fill_defaults": with_models("""select order_id, product_id, discount_pct, product_category,
        coalesce(discount_pct, 0.0) as discount_or_zero, coalesce(product_category, 'unknown') as category_or_unknown
        from int_order_items""", _SILVER),
    "share_of_partition": with_models("""select month_start, product_category, net_revenue, pct_of_monthly_revenue
        from mart_revenue_by_category""", _SILVER + ["mart_revenue_by_category"]),
    "safe_ratio": with_models("""select month_start, product_category, net_revenue, units_sold,
        net_revenue / nullif(units_sold, 0) as revenue_per_unit from mart_revenue_by_category""",
                              _SILVER + ["mart_revenue_by_category"]),
    "join_on_cast_key": with_models("""select o.order_id, o.user_id, c.customer_id, c.full_name
        from stg_orders o left join stg_customers c on cast(o.user_id as varchar) = c.customer_id""",
                                    ["stg_orders", "stg_customers"]),
    "explode_line_items": with_models("select * from cart_elements", ["stg_orders", "cart_elements"]),
}
