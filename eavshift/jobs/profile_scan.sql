-- Every stored profile in the 20 record columns, by name.
SELECT biography, creationdate, lastupdated, relationshipstatus, username, hometown, firstname, timezone, currentcity, userid, lastname, birthdate, homecountry, title, currentcountry, terms, gender, imageurl, homeaddress, location FROM user_profiles
