WITH items AS (
  SELECT capture_date, response_id, unnest(items) AS item FROM category_responses WHERE region = 'PL'),
listed AS (
  SELECT item.id AS category_id, item.snippet.title AS category_name, item.snippet.assignable AS assignable, capture_date AS listed_on
  FROM items WHERE item.id IS NOT NULL AND item.snippet.title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item.id ORDER BY capture_date DESC, response_id DESC, item.snippet.title) = 1)
SELECT * FROM listed
UNION ALL
SELECT category_id, category_name, assignable, NULL FROM video_categories
WHERE category_id NOT IN (SELECT category_id FROM listed)
