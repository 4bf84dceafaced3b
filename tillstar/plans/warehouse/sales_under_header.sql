SELECT order_id AS OrderID, user_id AS UserID, product_id AS ProductID, product_name AS ProductName,
       category AS Category, price AS Price, quantity AS Quantity, order_date AS OrderDate,
       city AS City
FROM raw_sales
