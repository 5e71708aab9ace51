SELECT count(*) AS line_count, count(*) - count(review_score) AS imputed_scores,
       count(DISTINCT l.category_name) AS categories_before,
       count(DISTINCT category) AS categories_after
FROM delivered_lines l JOIN categories USING (product_id)
