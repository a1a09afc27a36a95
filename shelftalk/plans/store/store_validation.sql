SELECT run_id, listing_page, product_pos, variant_pos, page_no, pos, rule, source, cell
FROM (
    SELECT *, 'undated' AS rule, "date" AS cell FROM typed WHERE review_date IS NULL
    UNION ALL
    SELECT t.*, 'future_date', "date" FROM typed t JOIN runs r USING (run_id) WHERE review_date > run_date
    UNION ALL
    SELECT *, 'bad_rating', rating FROM typed WHERE rating NOT IN ('', 'NE', 'n/a') AND stars IS NULL
    UNION ALL
    SELECT *, 'bad_age', buyer_age FROM typed WHERE buyer_age NOT IN ('', 'NE', 'n/a') AND (age IS NULL OR age > 120)
    UNION ALL
    SELECT *, 'no_product', product_url FROM typed WHERE product_url IS NULL
)
