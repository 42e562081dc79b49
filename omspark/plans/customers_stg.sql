SELECT customerid, firstname, lastname, email, phone, address, city, state, zipcode, updatedat,
       customername
FROM stg_customers
