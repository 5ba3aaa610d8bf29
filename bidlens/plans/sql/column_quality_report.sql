-- Missing, empty, padded and distinct values of every log column.
SELECT 'sessionid' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "sessionid" IS NULL) AS null_count, count(*) FILTER (WHERE "sessionid" = '') AS empty_count, count(*) FILTER (WHERE starts_with("sessionid", ' ') OR ends_with("sessionid", ' ')) AS padded_count, count(DISTINCT "sessionid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'advertisersid' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "advertisersid" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "advertisersid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'adorderid' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "adorderid" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "adorderid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'adcreativeid' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "adcreativeid" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "adcreativeid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'adplatformproviderid' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "adplatformproviderid" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "adplatformproviderid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'sdkversion' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "sdkversion" IS NULL) AS null_count, count(*) FILTER (WHERE "sdkversion" = '') AS empty_count, count(*) FILTER (WHERE starts_with("sdkversion", ' ') OR ends_with("sdkversion", ' ')) AS padded_count, count(DISTINCT "sdkversion") AS distinct_count FROM ad_events
UNION ALL
SELECT 'adplatformkey' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "adplatformkey" IS NULL) AS null_count, count(*) FILTER (WHERE "adplatformkey" = '') AS empty_count, count(*) FILTER (WHERE starts_with("adplatformkey", ' ') OR ends_with("adplatformkey", ' ')) AS padded_count, count(DISTINCT "adplatformkey") AS distinct_count FROM ad_events
UNION ALL
SELECT 'putinmodeltype' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "putinmodeltype" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "putinmodeltype") AS distinct_count FROM ad_events
UNION ALL
SELECT 'requestmode' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "requestmode" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "requestmode") AS distinct_count FROM ad_events
UNION ALL
SELECT 'adprice' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "adprice" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "adprice") AS distinct_count FROM ad_events
UNION ALL
SELECT 'adppprice' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "adppprice" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "adppprice") AS distinct_count FROM ad_events
UNION ALL
SELECT 'requestdate' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "requestdate" IS NULL) AS null_count, count(*) FILTER (WHERE "requestdate" = '') AS empty_count, count(*) FILTER (WHERE starts_with("requestdate", ' ') OR ends_with("requestdate", ' ')) AS padded_count, count(DISTINCT "requestdate") AS distinct_count FROM ad_events
UNION ALL
SELECT 'ip' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "ip" IS NULL) AS null_count, count(*) FILTER (WHERE "ip" = '') AS empty_count, count(*) FILTER (WHERE starts_with("ip", ' ') OR ends_with("ip", ' ')) AS padded_count, count(DISTINCT "ip") AS distinct_count FROM ad_events
UNION ALL
SELECT 'appid' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "appid" IS NULL) AS null_count, count(*) FILTER (WHERE "appid" = '') AS empty_count, count(*) FILTER (WHERE starts_with("appid", ' ') OR ends_with("appid", ' ')) AS padded_count, count(DISTINCT "appid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'appname' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "appname" IS NULL) AS null_count, count(*) FILTER (WHERE "appname" = '') AS empty_count, count(*) FILTER (WHERE starts_with("appname", ' ') OR ends_with("appname", ' ')) AS padded_count, count(DISTINCT "appname") AS distinct_count FROM ad_events
UNION ALL
SELECT 'uuid' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "uuid" IS NULL) AS null_count, count(*) FILTER (WHERE "uuid" = '') AS empty_count, count(*) FILTER (WHERE starts_with("uuid", ' ') OR ends_with("uuid", ' ')) AS padded_count, count(DISTINCT "uuid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'device' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "device" IS NULL) AS null_count, count(*) FILTER (WHERE "device" = '') AS empty_count, count(*) FILTER (WHERE starts_with("device", ' ') OR ends_with("device", ' ')) AS padded_count, count(DISTINCT "device") AS distinct_count FROM ad_events
UNION ALL
SELECT 'client' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "client" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "client") AS distinct_count FROM ad_events
UNION ALL
SELECT 'osversion' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "osversion" IS NULL) AS null_count, count(*) FILTER (WHERE "osversion" = '') AS empty_count, count(*) FILTER (WHERE starts_with("osversion", ' ') OR ends_with("osversion", ' ')) AS padded_count, count(DISTINCT "osversion") AS distinct_count FROM ad_events
UNION ALL
SELECT 'density' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "density" IS NULL) AS null_count, count(*) FILTER (WHERE "density" = '') AS empty_count, count(*) FILTER (WHERE starts_with("density", ' ') OR ends_with("density", ' ')) AS padded_count, count(DISTINCT "density") AS distinct_count FROM ad_events
UNION ALL
SELECT 'pw' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "pw" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "pw") AS distinct_count FROM ad_events
UNION ALL
SELECT 'ph' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "ph" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "ph") AS distinct_count FROM ad_events
UNION ALL
SELECT 'long' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "long" IS NULL) AS null_count, count(*) FILTER (WHERE "long" = '') AS empty_count, count(*) FILTER (WHERE starts_with("long", ' ') OR ends_with("long", ' ')) AS padded_count, count(DISTINCT "long") AS distinct_count FROM ad_events
UNION ALL
SELECT 'lat' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "lat" IS NULL) AS null_count, count(*) FILTER (WHERE "lat" = '') AS empty_count, count(*) FILTER (WHERE starts_with("lat", ' ') OR ends_with("lat", ' ')) AS padded_count, count(DISTINCT "lat") AS distinct_count FROM ad_events
UNION ALL
SELECT 'provincename' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "provincename" IS NULL) AS null_count, count(*) FILTER (WHERE "provincename" = '') AS empty_count, count(*) FILTER (WHERE starts_with("provincename", ' ') OR ends_with("provincename", ' ')) AS padded_count, count(DISTINCT "provincename") AS distinct_count FROM ad_events
UNION ALL
SELECT 'cityname' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "cityname" IS NULL) AS null_count, count(*) FILTER (WHERE "cityname" = '') AS empty_count, count(*) FILTER (WHERE starts_with("cityname", ' ') OR ends_with("cityname", ' ')) AS padded_count, count(DISTINCT "cityname") AS distinct_count FROM ad_events
UNION ALL
SELECT 'ispid' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "ispid" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "ispid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'ispname' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "ispname" IS NULL) AS null_count, count(*) FILTER (WHERE "ispname" = '') AS empty_count, count(*) FILTER (WHERE starts_with("ispname", ' ') OR ends_with("ispname", ' ')) AS padded_count, count(DISTINCT "ispname") AS distinct_count FROM ad_events
UNION ALL
SELECT 'networkmannerid' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "networkmannerid" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "networkmannerid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'networkmannername' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "networkmannername" IS NULL) AS null_count, count(*) FILTER (WHERE "networkmannername" = '') AS empty_count, count(*) FILTER (WHERE starts_with("networkmannername", ' ') OR ends_with("networkmannername", ' ')) AS padded_count, count(DISTINCT "networkmannername") AS distinct_count FROM ad_events
UNION ALL
SELECT 'iseffective' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "iseffective" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "iseffective") AS distinct_count FROM ad_events
UNION ALL
SELECT 'isbilling' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "isbilling" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "isbilling") AS distinct_count FROM ad_events
UNION ALL
SELECT 'adspacetype' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "adspacetype" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "adspacetype") AS distinct_count FROM ad_events
UNION ALL
SELECT 'adspacetypename' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "adspacetypename" IS NULL) AS null_count, count(*) FILTER (WHERE "adspacetypename" = '') AS empty_count, count(*) FILTER (WHERE starts_with("adspacetypename", ' ') OR ends_with("adspacetypename", ' ')) AS padded_count, count(DISTINCT "adspacetypename") AS distinct_count FROM ad_events
UNION ALL
SELECT 'devicetype' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "devicetype" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "devicetype") AS distinct_count FROM ad_events
UNION ALL
SELECT 'processnode' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "processnode" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "processnode") AS distinct_count FROM ad_events
UNION ALL
SELECT 'apptype' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "apptype" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "apptype") AS distinct_count FROM ad_events
UNION ALL
SELECT 'district' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "district" IS NULL) AS null_count, count(*) FILTER (WHERE "district" = '') AS empty_count, count(*) FILTER (WHERE starts_with("district", ' ') OR ends_with("district", ' ')) AS padded_count, count(DISTINCT "district") AS distinct_count FROM ad_events
UNION ALL
SELECT 'paymode' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "paymode" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "paymode") AS distinct_count FROM ad_events
UNION ALL
SELECT 'isbid' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "isbid" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "isbid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'bidprice' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "bidprice" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "bidprice") AS distinct_count FROM ad_events
UNION ALL
SELECT 'winprice' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "winprice" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "winprice") AS distinct_count FROM ad_events
UNION ALL
SELECT 'iswin' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "iswin" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "iswin") AS distinct_count FROM ad_events
UNION ALL
SELECT 'cur' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "cur" IS NULL) AS null_count, count(*) FILTER (WHERE "cur" = '') AS empty_count, count(*) FILTER (WHERE starts_with("cur", ' ') OR ends_with("cur", ' ')) AS padded_count, count(DISTINCT "cur") AS distinct_count FROM ad_events
UNION ALL
SELECT 'rate' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "rate" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "rate") AS distinct_count FROM ad_events
UNION ALL
SELECT 'cnywinprice' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "cnywinprice" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "cnywinprice") AS distinct_count FROM ad_events
UNION ALL
SELECT 'imei' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "imei" IS NULL) AS null_count, count(*) FILTER (WHERE "imei" = '') AS empty_count, count(*) FILTER (WHERE starts_with("imei", ' ') OR ends_with("imei", ' ')) AS padded_count, count(DISTINCT "imei") AS distinct_count FROM ad_events
UNION ALL
SELECT 'mac' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "mac" IS NULL) AS null_count, count(*) FILTER (WHERE "mac" = '') AS empty_count, count(*) FILTER (WHERE starts_with("mac", ' ') OR ends_with("mac", ' ')) AS padded_count, count(DISTINCT "mac") AS distinct_count FROM ad_events
UNION ALL
SELECT 'idfa' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "idfa" IS NULL) AS null_count, count(*) FILTER (WHERE "idfa" = '') AS empty_count, count(*) FILTER (WHERE starts_with("idfa", ' ') OR ends_with("idfa", ' ')) AS padded_count, count(DISTINCT "idfa") AS distinct_count FROM ad_events
UNION ALL
SELECT 'openudid' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "openudid" IS NULL) AS null_count, count(*) FILTER (WHERE "openudid" = '') AS empty_count, count(*) FILTER (WHERE starts_with("openudid", ' ') OR ends_with("openudid", ' ')) AS padded_count, count(DISTINCT "openudid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'androidid' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "androidid" IS NULL) AS null_count, count(*) FILTER (WHERE "androidid" = '') AS empty_count, count(*) FILTER (WHERE starts_with("androidid", ' ') OR ends_with("androidid", ' ')) AS padded_count, count(DISTINCT "androidid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'rtbprovince' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "rtbprovince" IS NULL) AS null_count, count(*) FILTER (WHERE "rtbprovince" = '') AS empty_count, count(*) FILTER (WHERE starts_with("rtbprovince", ' ') OR ends_with("rtbprovince", ' ')) AS padded_count, count(DISTINCT "rtbprovince") AS distinct_count FROM ad_events
UNION ALL
SELECT 'rtbcity' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "rtbcity" IS NULL) AS null_count, count(*) FILTER (WHERE "rtbcity" = '') AS empty_count, count(*) FILTER (WHERE starts_with("rtbcity", ' ') OR ends_with("rtbcity", ' ')) AS padded_count, count(DISTINCT "rtbcity") AS distinct_count FROM ad_events
UNION ALL
SELECT 'rtbdistrict' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "rtbdistrict" IS NULL) AS null_count, count(*) FILTER (WHERE "rtbdistrict" = '') AS empty_count, count(*) FILTER (WHERE starts_with("rtbdistrict", ' ') OR ends_with("rtbdistrict", ' ')) AS padded_count, count(DISTINCT "rtbdistrict") AS distinct_count FROM ad_events
UNION ALL
SELECT 'rtbstreet' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "rtbstreet" IS NULL) AS null_count, count(*) FILTER (WHERE "rtbstreet" = '') AS empty_count, count(*) FILTER (WHERE starts_with("rtbstreet", ' ') OR ends_with("rtbstreet", ' ')) AS padded_count, count(DISTINCT "rtbstreet") AS distinct_count FROM ad_events
UNION ALL
SELECT 'storeurl' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "storeurl" IS NULL) AS null_count, count(*) FILTER (WHERE "storeurl" = '') AS empty_count, count(*) FILTER (WHERE starts_with("storeurl", ' ') OR ends_with("storeurl", ' ')) AS padded_count, count(DISTINCT "storeurl") AS distinct_count FROM ad_events
UNION ALL
SELECT 'realip' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "realip" IS NULL) AS null_count, count(*) FILTER (WHERE "realip" = '') AS empty_count, count(*) FILTER (WHERE starts_with("realip", ' ') OR ends_with("realip", ' ')) AS padded_count, count(DISTINCT "realip") AS distinct_count FROM ad_events
UNION ALL
SELECT 'isqualityapp' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "isqualityapp" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "isqualityapp") AS distinct_count FROM ad_events
UNION ALL
SELECT 'bidfloor' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "bidfloor" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "bidfloor") AS distinct_count FROM ad_events
UNION ALL
SELECT 'aw' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "aw" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "aw") AS distinct_count FROM ad_events
UNION ALL
SELECT 'ah' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "ah" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "ah") AS distinct_count FROM ad_events
UNION ALL
SELECT 'imeimd5' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "imeimd5" IS NULL) AS null_count, count(*) FILTER (WHERE "imeimd5" = '') AS empty_count, count(*) FILTER (WHERE starts_with("imeimd5", ' ') OR ends_with("imeimd5", ' ')) AS padded_count, count(DISTINCT "imeimd5") AS distinct_count FROM ad_events
UNION ALL
SELECT 'macmd5' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "macmd5" IS NULL) AS null_count, count(*) FILTER (WHERE "macmd5" = '') AS empty_count, count(*) FILTER (WHERE starts_with("macmd5", ' ') OR ends_with("macmd5", ' ')) AS padded_count, count(DISTINCT "macmd5") AS distinct_count FROM ad_events
UNION ALL
SELECT 'idfamd5' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "idfamd5" IS NULL) AS null_count, count(*) FILTER (WHERE "idfamd5" = '') AS empty_count, count(*) FILTER (WHERE starts_with("idfamd5", ' ') OR ends_with("idfamd5", ' ')) AS padded_count, count(DISTINCT "idfamd5") AS distinct_count FROM ad_events
UNION ALL
SELECT 'openudidmd5' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "openudidmd5" IS NULL) AS null_count, count(*) FILTER (WHERE "openudidmd5" = '') AS empty_count, count(*) FILTER (WHERE starts_with("openudidmd5", ' ') OR ends_with("openudidmd5", ' ')) AS padded_count, count(DISTINCT "openudidmd5") AS distinct_count FROM ad_events
UNION ALL
SELECT 'androididmd5' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "androididmd5" IS NULL) AS null_count, count(*) FILTER (WHERE "androididmd5" = '') AS empty_count, count(*) FILTER (WHERE starts_with("androididmd5", ' ') OR ends_with("androididmd5", ' ')) AS padded_count, count(DISTINCT "androididmd5") AS distinct_count FROM ad_events
UNION ALL
SELECT 'imeisha1' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "imeisha1" IS NULL) AS null_count, count(*) FILTER (WHERE "imeisha1" = '') AS empty_count, count(*) FILTER (WHERE starts_with("imeisha1", ' ') OR ends_with("imeisha1", ' ')) AS padded_count, count(DISTINCT "imeisha1") AS distinct_count FROM ad_events
UNION ALL
SELECT 'macsha1' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "macsha1" IS NULL) AS null_count, count(*) FILTER (WHERE "macsha1" = '') AS empty_count, count(*) FILTER (WHERE starts_with("macsha1", ' ') OR ends_with("macsha1", ' ')) AS padded_count, count(DISTINCT "macsha1") AS distinct_count FROM ad_events
UNION ALL
SELECT 'idfasha1' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "idfasha1" IS NULL) AS null_count, count(*) FILTER (WHERE "idfasha1" = '') AS empty_count, count(*) FILTER (WHERE starts_with("idfasha1", ' ') OR ends_with("idfasha1", ' ')) AS padded_count, count(DISTINCT "idfasha1") AS distinct_count FROM ad_events
UNION ALL
SELECT 'openudidsha1' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "openudidsha1" IS NULL) AS null_count, count(*) FILTER (WHERE "openudidsha1" = '') AS empty_count, count(*) FILTER (WHERE starts_with("openudidsha1", ' ') OR ends_with("openudidsha1", ' ')) AS padded_count, count(DISTINCT "openudidsha1") AS distinct_count FROM ad_events
UNION ALL
SELECT 'androididsha1' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "androididsha1" IS NULL) AS null_count, count(*) FILTER (WHERE "androididsha1" = '') AS empty_count, count(*) FILTER (WHERE starts_with("androididsha1", ' ') OR ends_with("androididsha1", ' ')) AS padded_count, count(DISTINCT "androididsha1") AS distinct_count FROM ad_events
UNION ALL
SELECT 'uuidunknow' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "uuidunknow" IS NULL) AS null_count, count(*) FILTER (WHERE "uuidunknow" = '') AS empty_count, count(*) FILTER (WHERE starts_with("uuidunknow", ' ') OR ends_with("uuidunknow", ' ')) AS padded_count, count(DISTINCT "uuidunknow") AS distinct_count FROM ad_events
UNION ALL
SELECT 'userid' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "userid" IS NULL) AS null_count, count(*) FILTER (WHERE "userid" = '') AS empty_count, count(*) FILTER (WHERE starts_with("userid", ' ') OR ends_with("userid", ' ')) AS padded_count, count(DISTINCT "userid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'iptype' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "iptype" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "iptype") AS distinct_count FROM ad_events
UNION ALL
SELECT 'initbidprice' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "initbidprice" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "initbidprice") AS distinct_count FROM ad_events
UNION ALL
SELECT 'adpayment' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "adpayment" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "adpayment") AS distinct_count FROM ad_events
UNION ALL
SELECT 'agentrate' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "agentrate" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "agentrate") AS distinct_count FROM ad_events
UNION ALL
SELECT 'lomarkrate' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "lomarkrate" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "lomarkrate") AS distinct_count FROM ad_events
UNION ALL
SELECT 'adxrate' AS column_name, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "adxrate" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "adxrate") AS distinct_count FROM ad_events
UNION ALL
SELECT 'title' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "title" IS NULL) AS null_count, count(*) FILTER (WHERE "title" = '') AS empty_count, count(*) FILTER (WHERE starts_with("title", ' ') OR ends_with("title", ' ')) AS padded_count, count(DISTINCT "title") AS distinct_count FROM ad_events
UNION ALL
SELECT 'keywords' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "keywords" IS NULL) AS null_count, count(*) FILTER (WHERE "keywords" = '') AS empty_count, count(*) FILTER (WHERE starts_with("keywords", ' ') OR ends_with("keywords", ' ')) AS padded_count, count(DISTINCT "keywords") AS distinct_count FROM ad_events
UNION ALL
SELECT 'tagid' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "tagid" IS NULL) AS null_count, count(*) FILTER (WHERE "tagid" = '') AS empty_count, count(*) FILTER (WHERE starts_with("tagid", ' ') OR ends_with("tagid", ' ')) AS padded_count, count(DISTINCT "tagid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'callbackdate' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "callbackdate" IS NULL) AS null_count, count(*) FILTER (WHERE "callbackdate" = '') AS empty_count, count(*) FILTER (WHERE starts_with("callbackdate", ' ') OR ends_with("callbackdate", ' ')) AS padded_count, count(DISTINCT "callbackdate") AS distinct_count FROM ad_events
UNION ALL
SELECT 'channelid' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "channelid" IS NULL) AS null_count, count(*) FILTER (WHERE "channelid" = '') AS empty_count, count(*) FILTER (WHERE starts_with("channelid", ' ') OR ends_with("channelid", ' ')) AS padded_count, count(DISTINCT "channelid") AS distinct_count FROM ad_events
UNION ALL
SELECT 'mediatype' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "mediatype" IS NULL) AS null_count, CAST(0 AS BIGINT) AS empty_count, CAST(0 AS BIGINT) AS padded_count, count(DISTINCT "mediatype") AS distinct_count FROM ad_events
