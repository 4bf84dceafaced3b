-- The content key of the columns product_id, product_name, category and price.
('0x' || md5(concat_ws('|',
    coalesce(length(product_id) || ':' || product_id, 'N'),
    coalesce(length(product_name) || ':' || product_name, 'N'),
    coalesce(length(category) || ':' || category, 'N'),
    coalesce(length(price::VARCHAR) || ':' || price::VARCHAR, 'N')
))[1:15])::BIGINT
