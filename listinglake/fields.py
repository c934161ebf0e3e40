"""The exported property fields, their Spark types and the two CSV layouts."""

TEXT = "string"
FLAG = "boolean"
DAY = "date"
MONEY = "decimal(14,2)"
MEASURE = "double"
COUNT = "int"
IDENTIFIER = "bigint"
MONEY_TOTAL = "decimal(24,2)"

# Spark type of each exported field, in the column order of a sold file.
FIELD_TYPES = {
    "BuyerAgentAOR": TEXT,
    "ListAgentAOR": TEXT,
    "Flooring": TEXT,
    "ViewYN": FLAG,
    "WaterfrontYN": FLAG,
    "BasementYN": FLAG,
    "PoolPrivateYN": FLAG,
    "OriginalListPrice": MONEY,
    "ListingKey": TEXT,
    "CloseDate": DAY,
    "ClosePrice": MONEY,
    "ListAgentFirstName": TEXT,
    "ListAgentLastName": TEXT,
    "Latitude": MEASURE,
    "Longitude": MEASURE,
    "UnparsedAddress": TEXT,
    "PropertyType": TEXT,
    "LivingArea": MEASURE,
    "ListPrice": MONEY,
    "DaysOnMarket": COUNT,
    "ListOfficeName": TEXT,
    "BuyerOfficeName": TEXT,
    "CoListOfficeName": TEXT,
    "ListAgentFullName": TEXT,
    "CoListAgentFirstName": TEXT,
    "CoListAgentLastName": TEXT,
    "BuyerAgentMlsId": TEXT,
    "BuyerAgentFirstName": TEXT,
    "BuyerAgentLastName": TEXT,
    "FireplacesTotal": COUNT,
    "AssociationFeeFrequency": TEXT,
    "AboveGradeFinishedArea": MEASURE,
    "ListingKeyNumeric": IDENTIFIER,
    "MLSAreaMajor": TEXT,
    "TaxAnnualAmount": MONEY,
    "CountyOrParish": TEXT,
    "MlsStatus": TEXT,
    "ElementarySchool": TEXT,
    "AttachedGarageYN": FLAG,
    "ParkingTotal": MEASURE,
    "BuilderName": TEXT,
    "PropertySubType": TEXT,
    "LotSizeAcres": MEASURE,
    "SubdivisionName": TEXT,
    "BuyerOfficeAOR": TEXT,
    "YearBuilt": COUNT,
    "StreetNumberNumeric": IDENTIFIER,
    "ListingId": TEXT,
    "BathroomsTotalInteger": COUNT,
    "City": TEXT,
    "TaxYear": COUNT,
    "BuildingAreaTotal": MEASURE,
    "BedroomsTotal": COUNT,
    "ContractStatusChangeDate": DAY,
    "ElementarySchoolDistrict": TEXT,
    "CoBuyerAgentFirstName": TEXT,
    "PurchaseContractDate": DAY,
    "ListingContractDate": DAY,
    "BelowGradeFinishedArea": MEASURE,
    "BusinessType": TEXT,
    "StateOrProvince": TEXT,
    "CoveredSpaces": MEASURE,
    "MiddleOrJuniorSchool": TEXT,
    "FireplaceYN": FLAG,
    "Stories": COUNT,
    "HighSchool": TEXT,
    "Levels": TEXT,
    "LotSizeDimensions": TEXT,
    "LotSizeArea": MEASURE,
    "MainLevelBedrooms": COUNT,
    "NewConstructionYN": FLAG,
    "GarageSpaces": MEASURE,
    "HighSchoolDistrict": TEXT,
    "PostalCode": TEXT,
    "AssociationFee": MONEY,
    "LotSizeSquareFeet": MEASURE,
    "MiddleOrJuniorSchoolDistrict": TEXT,
    "OriginatingSystemName": TEXT,
    "OriginatingSystemSubName": TEXT,
}

# Column order of a listing file: 81 columns, with eleven names appearing twice.
LISTING_HEADER = (
    "OriginalListPrice",
    "ListingKey",
    "CloseDate",
    "ClosePrice",
    "ListAgentFirstName",
    "ListAgentLastName",
    "Latitude",
    "Longitude",
    "UnparsedAddress",
    "PropertyType",
    "LivingArea",
    "ListPrice",
    "DaysOnMarket",
    "ListOfficeName",
    "BuyerOfficeName",
    "CoListOfficeName",
    "ListAgentFullName",
    "CoListAgentFirstName",
    "CoListAgentLastName",
    "BuyerAgentMlsId",
    "BuyerAgentFirstName",
    "BuyerAgentLastName",
    "FireplacesTotal",
    "AssociationFeeFrequency",
    "AboveGradeFinishedArea",
    "ListingKeyNumeric",
    "MLSAreaMajor",
    "TaxAnnualAmount",
    "CountyOrParish",
    "PropertyType",
    "MlsStatus",
    "ElementarySchool",
    "ListAgentFirstName",
    "AttachedGarageYN",
    "ParkingTotal",
    "BuilderName",
    "PropertySubType",
    "LotSizeAcres",
    "SubdivisionName",
    "BuyerOfficeAOR",
    "YearBuilt",
    "DaysOnMarket",
    "StreetNumberNumeric",
    "LivingArea",
    "ListingId",
    "BathroomsTotalInteger",
    "City",
    "TaxYear",
    "BuildingAreaTotal",
    "BedroomsTotal",
    "ContractStatusChangeDate",
    "Longitude",
    "ElementarySchoolDistrict",
    "CoBuyerAgentFirstName",
    "PurchaseContractDate",
    "ListingContractDate",
    "BelowGradeFinishedArea",
    "BusinessType",
    "Latitude",
    "ListPrice",
    "StateOrProvince",
    "CoveredSpaces",
    "MiddleOrJuniorSchool",
    "FireplaceYN",
    "Stories",
    "HighSchool",
    "Levels",
    "ListAgentLastName",
    "CloseDate",
    "LotSizeDimensions",
    "LotSizeArea",
    "MainLevelBedrooms",
    "NewConstructionYN",
    "GarageSpaces",
    "HighSchoolDistrict",
    "PostalCode",
    "BuyerOfficeName",
    "AssociationFee",
    "LotSizeSquareFeet",
    "MiddleOrJuniorSchoolDistrict",
    "UnparsedAddress",
)

SOLD_FIELDS = tuple(FIELD_TYPES)
LISTING_FIELDS = tuple(dict.fromkeys(LISTING_HEADER))
SOLD_SCHEMA = ", ".join(
    f"{name} {spark_type}" for name, spark_type in FIELD_TYPES.items()
)
