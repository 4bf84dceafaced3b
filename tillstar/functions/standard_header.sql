'OrderID,UserID,ProductID,ProductName,Category,Price,Quantity,OrderDate,City'
