-- The stored profile with the smallest userid, as a quick read check of the store.
SELECT biography, creationdate, lastupdated, relationshipstatus, username, hometown, firstname, timezone, currentcity, userid, lastname, birthdate, homecountry, title, currentcountry, terms, gender, imageurl, homeaddress, location FROM user_profiles WHERE userid = (SELECT min(userid) FROM user_profiles)
