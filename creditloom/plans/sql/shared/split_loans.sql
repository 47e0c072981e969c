-- The labelled book with each loan's place in its class's draw order, and its part of the exact split.
SELECT
    *,
    CASE
        WHEN class_position <= ceil(class_size / 5) THEN 'test'
        WHEN class_position <= ceil(class_size / 5) + ceil((class_size - ceil(class_size / 5)) / 4) THEN 'validation'
        ELSE 'train'
    END AS split
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY is_default ORDER BY draw, loan_id) AS class_position,
        count(*) OVER (PARTITION BY is_default) AS class_size
    FROM $labelled_loans
)
