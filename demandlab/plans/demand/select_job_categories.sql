-- Route sales records to the tuning jobs that ask for their category.
WITH lists AS (
    SELECT job_name, if(json_valid(category), category, 'null')::JSON AS listed FROM tuning_configs
), wanted AS (
    SELECT job_name, unnest(listed ->> '$[*]') AS category FROM lists
    WHERE json_type(listed) = 'ARRAY' AND list_distinct(json_type(listed, '$[*]')) = ['VARCHAR']
)
SELECT DISTINCT job_name, sale_id, category, store_id, sale_date, units_sold
FROM daily_sales JOIN wanted USING (category)
