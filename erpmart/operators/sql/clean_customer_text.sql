-- needs: 
SELECT name,
       replace(replace(replace(replace(replace(customer_name, chr(65279), ''), chr(8239), ' '), chr(8377), 'Rs.'), chr(8364), 'EUR'), chr(163), 'GBP') AS customer_name,
       replace(replace(replace(replace(replace(customer_group, chr(65279), ''), chr(8239), ' '), chr(8377), 'Rs.'), chr(8364), 'EUR'), chr(163), 'GBP') AS customer_group,
       replace(replace(replace(replace(replace(territory, chr(65279), ''), chr(8239), ' '), chr(8377), 'Rs.'), chr(8364), 'EUR'), chr(163), 'GBP') AS territory
FROM customer_master
