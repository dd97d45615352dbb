SELECT false AS has_key,
       'name,gender,address,city,nation,zip,latitude,longitude,email' AS field_names,
       name, gender, address, city, nation, zip, latitude, longitude, email
FROM flat_users
