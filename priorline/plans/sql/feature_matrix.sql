WITH {{anchors}}, {{transactions}}, {{features}}
SELECT * FROM filled
