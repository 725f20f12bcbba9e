SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT market) AS BIGINT) AS markets,
    CAST(count(DISTINCT channel) AS BIGINT) AS channels, CAST(count(DISTINCT period) AS BIGINT) AS periods,
    coalesce(sum(media_spend), 0.0) AS media_spend, coalesce(sum(agency_fee), 0.0) AS agency_fee,
    coalesce(sum(all_in_cost), 0.0) AS all_in_cost, coalesce(sum(online_nps_attributed), 0.0) AS online_nps_attributed,
    list_sort(list_distinct(list(month))) AS month_axis, list_sort(list_distinct(list(period))) AS period_axis
FROM attributed
