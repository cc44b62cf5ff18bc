SELECT CASE table_name
           WHEN 'monthly_incident_counts' THEN 'total_crimes_during_the_past_5_years_per_month'
           WHEN 'top_locations_for_category' THEN 'top_10_theft_crimes_location_past_3y'
           WHEN 'yearly_incident_counts' THEN 'total_crimes_per_year'
           WHEN 'top_arrest_categories' THEN 'types_of_crimes_most_arrested_from_2016_to_2019'
       END AS table_name,
       label, incident_count, rank
FROM ${plans.report_batch} AS standard
WHERE standard.table_name <> 'quiet_night_locations'
UNION ALL
SELECT 'safest_locations_4pm_to_10pm', location_description, NULL, NULL
FROM ${reports.quiet_night_locations_compat}
